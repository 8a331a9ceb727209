from datetime import datetime

from pyspark.sql import functions as F

from marketlake.functions.numbers import coerce_number, round_exact_binary, round_half_even
from marketlake.functions.text import blank_to_null, location_label, normalize_title, normalize_upper, strip
from marketlake.functions.time import date_key, days_between, month_label, parse_timestamp


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case_splits_runs_of_letters(spark):
    got = one_column(spark, ["  são paulo ", "santa barbara d'oeste", "mogi-guacu", "\tRIO 2 rios\n", None, ""],
                     "string", normalize_title)
    assert got == ["São Paulo", "Santa Barbara D'Oeste", "Mogi-Guacu", "Rio 2 Rios", None, ""]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    got = one_column(spark, ["　 a b  \n", "sp ", "\t", None], "string", strip)
    assert got == ["a b", "sp", "", None]
    assert one_column(spark, ["sp ", " Rj"], "string", normalize_upper) == ["SP", "RJ"]
    assert one_column(spark, ["  ", " bom ", None], "string", blank_to_null) == [None, "bom", None]


def test_location_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("São Paulo", "SP"), (None, "SP"), ("Rio", None)], "c string, s string")
    got = [r[0] for r in df.select(location_label(F.col("c"), F.col("s"))).collect()]
    assert got == ["São Paulo, SP", None, None]


def test_timestamps_parse_only_in_the_one_layout(spark):
    values = ["2017-10-02 10:00:00", "2017-02-30 10:00:00", "2017-10-02", "0000-00-00 00:00:00", "", "N/A",
              "2017-10-02 24:00:00", "2017-10-02 10:00:60", "2017-10-02 10:00:00\n", " 2017-10-02 10:00:00", None]
    got = one_column(spark, values, "string", parse_timestamp)
    assert got[0] == datetime(2017, 10, 2, 10, 0, 0)
    assert got[1:] == [None] * (len(values) - 1)
    df = spark.createDataFrame([("2017-10-02 10:00:00",)], "x string")
    assert dict(df.select(parse_timestamp(F.col("x")).alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_days_round_half_to_even_and_never_show_negative_zero(spark):
    df = spark.createDataFrame([
        ("2017-10-02 10:00:00", "2017-10-02 16:00:00"),   # 0.25 days -> 0.2
        ("2017-10-02 10:00:00", "2017-10-02 17:12:00"),   # 0.3 days
        ("2017-11-01 12:00:00", "2017-11-01 00:00:00"),   # -0.5 days
        ("2017-11-01 12:00:00", "2017-11-01 11:00:00"),   # -0.04 days -> 0.0, not -0.0
        ("2017-11-01 12:00:00", None),
    ], "a string, b string")
    got = [r[0] for r in df.select(days_between(parse_timestamp(F.col("a")), parse_timestamp(F.col("b")))).collect()]
    assert got[:4] == [0.2, 0.3, -0.5, 0.0] and got[4] is None
    assert str(got[3]) == "0.0"


def test_rounding_rules(spark):
    assert one_column(spark, [110.0, 25.5, 0.125 + 0.0, 1.005], "double", lambda c: round_half_even(c, 2)) == \
        [110.0, 25.5, 0.12, 1.0]
    got = one_column(spark, [2.675, 5.35 / 2, 0.125, 0.375, 1.005, 10.0], "double",
                     lambda c: round_exact_binary(c, 2))
    assert got == [round(2.675, 2), round(5.35 / 2, 2), round(0.125, 2), round(0.375, 2), round(1.005, 2), 10.0]


def test_numbers_parse_after_stripping(spark):
    got = one_column(spark, [" 3 ", "2.0", "x", "", None, "-1", "NaN", "1e2", ".5"], "string", coerce_number)
    assert got == [3.0, 2.0, None, None, None, -1.0, None, 100.0, 0.5]


def test_date_key_and_month_label(spark):
    df = spark.createDataFrame([("2017-10-02 10:00:00",)], "x string")
    row = df.select(date_key(parse_timestamp(F.col("x"))).alias("k"),
                    month_label(F.lit("October"), F.lit(2017)).alias("m")).first()
    assert row["k"] == 20171002 and row["m"] == "Oct 2017"
