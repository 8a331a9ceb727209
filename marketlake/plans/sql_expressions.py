"""DuckDB spellings of the column rules, for the reference SQL that states in
plain SQL what each job returns.  The tests run that SQL over the raw tables
and compare it with the Spark job."""

from __future__ import annotations

from marketlake.functions.numbers import DECIMAL_NUMBER
from marketlake.functions.text import EDGE_WHITESPACE, LETTER_RUNS
from marketlake.functions.time import TIMESTAMP_TEXT

_TS_FULL = TIMESTAMP_TEXT.lstrip("^").removesuffix(r"\z")
_NUM_FULL = DECIMAL_NUMBER.lstrip("^").removesuffix(r"\z")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE_WHITESPACE}', '', 'g')"


def title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '{LETTER_RUNS}'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def ts(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_TS_FULL}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"


def num(x: str) -> str:
    s = strip(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM_FULL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def nonan(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


def days(a: str, b: str) -> str:
    """Elapsed days from a to b, half-even to one decimal."""
    return (f"(round_even(date_diff('second', {a}, {b}) / 86400.0::DOUBLE * 10.0::DOUBLE, 0) "
            f"/ 10.0::DOUBLE + 0.0::DOUBLE)")


def round2_even(x: str) -> str:
    return f"(round_even(({x}) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE)"


def before(later: str, earlier: str) -> str:
    return f"coalesce({later} < {earlier}, false)"


def mean(x: str) -> str:
    return f"(sum({x})::DOUBLE / nullif(count({x}), 0))"


def month_label(name: str, year: str) -> str:
    return f"(substr({name}, 1, 3) || ' ' || CAST({year} AS VARCHAR))"
