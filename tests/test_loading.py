import datetime
import os

import pytest

from marketlake import catalog
from marketlake.plans.jobs import WAREHOUSE_TABLES, LakeJobs
from marketlake.plans.reports import SalesFilters, sales_slice
from marketlake.sources.lake import Lake
from marketlake.sources.raw import MissingInputError, RawSource, read_csv
from tests.fixtures import write_fixture


def _feed(spark, source, target, without_seller=False):
    for name in ("raw_customers", "raw_sellers", "raw_orders", "raw_order_items", "raw_products", "raw_categories"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if without_seller and name == "raw_sellers":
            busiest = spark.read.parquet(f"{source}/raw_order_items.parquet").groupBy("seller_id").count().orderBy("count", ascending=False).first()[0]
            rows = rows.where(rows.seller_id != busiest)
        rows.coalesce(1).write.parquet(f"{target}/{name}.parquet")
    return target


def test_load_does_not_depend_on_broadcast_joins(spark, data_dir, tmp_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        jobs = catalog.build_star(catalog.fresh_jobs(spark, os.path.join(data_dir, "sf0.001"), "test"))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    filters = SalesFilters(start=datetime.date(2020, 1, 1), end=datetime.date(2021, 6, 30))
    assert jobs.sliced_view(filters).count() == sales_slice(jobs.sales_view(), filters).count() > 0


def test_orphans_are_reported(spark, data_dir, tmp_root):
    feed = _feed(spark, os.path.join(data_dir, "sf0.001"), f"{tmp_root}/feed", without_seller=True)
    rows = {row["foreign_key"]: row for row in catalog.orphan_fact_keys(spark, feed).collect()}
    assert rows["seller_key"]["null_rows"] > 0


def test_csv_columns_are_taken_by_name(spark, tmp_root):
    with open(f"{tmp_root}/t.csv", "w") as file:
        file.write("b,a\n2,x\n")
    assert [tuple(row) for row in read_csv(spark, f"{tmp_root}/t.csv", spark.createDataFrame([], "a string, b int").schema).collect()] == [("x", 2)]


def _contents(jobs):
    return {name: sorted(map(repr, jobs.lake.read(jobs.spark, "warehouse", name).collect())) for name in [*WAREHOUSE_TABLES, "fact_order_items_by_month"]}


def test_a_stopped_load_leaves_the_whole_warehouse(spark, tmp_root, monkeypatch):
    first = LakeJobs(spark, RawSource(write_fixture(spark, f"{tmp_root}/one")), Lake(f"{tmp_root}/lake"))
    first.refresh()
    before = _contents(first)
    late = [("o1", "c1", "delivered", "2031-10-02 10:00:00", None, None, None, None)]
    second = LakeJobs(spark, RawSource(write_fixture(spark, f"{tmp_root}/two", raw_orders=late)), first.lake)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Lake, "commit_together", stop)
        with pytest.raises(KeyboardInterrupt):
            second.refresh()
    assert _contents(second) == before
    second.refresh()
    after = _contents(second)
    assert len(after["dim_date"]) > len(before["dim_date"]) and len(after["fact_order_items"]) == len(after["fact_order_items_by_month"]) == 2
    removed = {row.rule: row.removed for row in second.lake.read(spark, "clean", "order_items_removed").collect()}
    assert removed == {"bad_price": 1, "bad_freight": 1, "duplicates": 1}


def test_a_renamed_column_stops_the_load_at_its_table(spark, tmp_root):
    feed = write_fixture(spark, f"{tmp_root}/feed", raw_order_items=None)
    spark.createDataFrame([("o1", 1)], "order_id string, item int").write.parquet(f"{feed}/raw_order_items.parquet")
    jobs = LakeJobs(spark, RawSource(feed), Lake(f"{tmp_root}/lake"))
    with pytest.raises(MissingInputError, match="order_item_id"):
        jobs.ingest()
    assert jobs.lake.exists(spark, "staging", "geolocation") and not jobs.lake.exists(spark, "staging", "payments")
