"""Text normalisation expressions.

All functions take and return ``Column`` objects and stay inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters Python's str.isspace accepts, which the
# cleaning rules follow): tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# ogham space, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Leading or trailing white space, as one pattern (\z: the very end of the
# text, so a final line break is not treated specially).
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# A run of letters or a run of non-letters; title casing works per run.
LETTER_RUNS = r"\p{L}+|\P{L}+"


def strip(c: Column) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Any non-letter (space, apostrophe, hyphen, digit) ends a run, so
    ``d'oeste`` becomes ``D'Oeste`` and ``mogi-guacu`` becomes ``Mogi-Guacu``.
    Spark's ``initcap`` only splits on spaces, hence the run-wise rewrite.
    """
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUNS), F.lit(0))
    cased = F.transform(
        runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def normalize_title(c: Column) -> Column:
    """Strip, then title case (city names)."""
    return title_case(strip(c))


def normalize_upper(c: Column) -> Column:
    """Strip, then upper case (state codes)."""
    return F.upper(strip(c))


def normalize_lower(c: Column) -> Column:
    """Strip, then lower case (payment types, category names)."""
    return F.lower(strip(c))


def blank_to_null(c: Column) -> Column:
    """Strip; text that is empty afterwards becomes NULL."""
    return F.nullif(strip(c), F.lit(""))


def location_label(city: Column, state: Column) -> Column:
    """``'City, ST'``; NULL when either part is NULL (``concat`` propagates NULL)."""
    return F.concat(city, F.lit(", "), state)
