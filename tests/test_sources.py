import os

from marketlake.schemas import raw_columns
from marketlake.sources.raw import RawSource


def test_csv_feed_reads_quoted_line_breaks_and_missing_tokens(spark, tmp_root):
    # A made-up review file: a quoted comment with a line break and a doubled
    # quote, and missing values spelled as the CSV reader of a data-frame
    # library would treat them.
    text = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,NA,"muito ""bom""\nchegou cedo",2017-10-11 00:00:00,2017-10-12 12:00:00\n'
        "r2,o2,3,,N/A,2017-10-11 00:00:00,\n"
    )
    folder = os.path.join(tmp_root, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "raw_reviews.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    df = RawSource(folder, fmt="csv").read(spark, "raw_reviews")
    rows = {r["review_id"]: r for r in df.collect()}
    assert df.columns[:7] == raw_columns("raw_reviews")
    assert rows["r1"]["review_comment_message"] == 'muito "bom"\nchegou cedo'
    assert rows["r1"]["review_comment_title"] is None and rows["r1"]["review_score"] == 5
    assert rows["r2"]["review_comment_message"] is None and rows["r2"]["review_answer_timestamp"] is None
    assert dict(df.dtypes)["review_score"] == "bigint"


def test_missing_raw_file_is_reported(spark, tmp_root):
    import pytest

    from marketlake.sources.raw import MissingInputError

    with pytest.raises(MissingInputError):
        RawSource(tmp_root).read(spark, "raw_orders")
