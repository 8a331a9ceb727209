"""Reports follow raw files that change within a session."""

import os
import shutil

from pyspark.sql import functions as F

from marketlake import catalog


def test_reports_follow_a_replaced_raw_table(spark, data_dir, tmp_root):
    source, feed = os.path.join(data_dir, "sf0.001"), os.path.join(tmp_root, "feed")
    os.makedirs(feed)
    for name in os.listdir(source):
        if name.startswith("raw_") and name != "raw_orders.parquet":
            shutil.copy(os.path.join(source, name), feed)
    orders, path = spark.read.parquet(f"{source}/raw_orders.parquet"), f"{feed}/raw_orders.parquet"

    def counted():
        return (catalog.monthly_revenue(spark, feed).agg(F.sum("order_count")).first()[0],
                catalog.stream_daily_revenue(spark, feed).agg(F.sum("order_count")).first()[0])

    orders.where(F.crc32("order_id") % 2 == 0).write.parquet(path)
    half = counted()
    orders.where(F.crc32("order_id") % 2 == 1).write.mode("append").parquet(path)
    whole = counted()
    assert half[0] == half[1] < whole[0] == whole[1]
    assert counted() == whole
