"""Bringing the warehouse up to date from deliveries of new and changed orders.

A delivery holds cleaned orders and items with the customers, products and
sellers they name.  New rows are added and rows that are there already are
replaced; surrogate keys never change.  The fact is kept in one folder per
purchase month.  A delivery writes the months anew that it touches, and a small
table says in which version each month is found, so the cost of a load depends
on the delivery and its months, not on all that was loaded before.

Everything that a load writes belongs to one version, which is committed by a
single marker once all checks have passed.  A load that stops changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.keys import dense_key
from marketlake.operators.validate import gate, violations
from marketlake.plans import warehouse as W
from marketlake.session import stored
from marketlake.sources.lake import Lake, new_version

ITEM = ["order_id", "order_item_id"]
FACT, MONTHS, LOADS = "fact_order_items_parts", "fact_order_items_months", "loads"
DIMENSIONS = {"dim_customer": ("customer_id", "customer_key"), "dim_product": ("product_id", "product_key"), "dim_seller": ("seller_id", "seller_key")}
#: The fact's columns, and the numbers of the first and the last load that had the row.
FACT_DDL = W.WAREHOUSE_DDL["fact_order_items"] + ", first_load int, last_load int"


@dataclass(frozen=True)
class Delivery:
    """Clean tables of one delivery."""

    name: str
    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame


def merged_dimension(known: DataFrame | None, delivered: DataFrame, natural: str, key: str) -> DataFrame:
    """``known`` with the attributes of ``delivered`` and its new members, whose
    keys go on from the highest one in the order of their ids.  Rows that
    ``delivered`` repeats count once.  Both meet in one join, so each is
    shuffled once."""
    if known is None:
        return dense_key(delivered, [natural], key, distinct=True)
    highest = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    attributes = F.struct(*[c for c in delivered.columns if c != natural])
    after = delivered.repartition(natural).distinct().select(natural, attributes.alias("_after"))
    members = stored(known.select(natural, key, attributes.alias("_before")).join(after, natural, "full")
                     .select(natural, key, F.coalesce("_after", "_before").alias("_now")).select(natural, key, "_now.*"), "members")
    new = dense_key(members.where(F.col(key).isNull()).drop(key), [natural], key).withColumn(key, F.col(key) + F.lit(highest))
    return members.where(F.col(key).isNotNull()).unionByName(new)


@dataclass(frozen=True)
class DeliveredWarehouse:
    """The star schema in ``lake``, loaded delivery by delivery."""

    spark: SparkSession
    lake: Lake

    def loads(self) -> list[tuple[int, str, int]]:
        """``(number, delivery, highest fact key)`` of every load so far."""
        if not self.lake.exists(self.spark, "warehouse", LOADS):
            return []
        return sorted(tuple(row) for row in self.lake.read(self.spark, "warehouse", LOADS).collect())

    def dimension(self, name: str) -> DataFrame:
        return self.lake.read(self.spark, "warehouse", name)

    def _months(self) -> dict[int, str]:
        """In which version each purchase month is found."""
        return dict(self.lake.read(self.spark, "warehouse", MONTHS).collect()) if self.loads() else {}

    def fact(self, months: set[int] | None = None) -> DataFrame:
        """The fact, or its rows of some purchase months; only their folders are read."""
        folder = self.lake.table_dir("warehouse", FACT)
        paths = [f"{folder}/{version}/purchase_month={month}" for month, version in self._months().items() if months is None or month in months]
        return self.spark.read.schema(FACT_DDL).parquet(*paths) if paths else self.spark.createDataFrame([], FACT_DDL)

    def load(self, delivery: Delivery) -> None:
        """Add and replace what ``delivery`` holds.  The latest delivery may be
        loaded again, which changes nothing."""
        loads, version = self.loads(), new_version()
        if loads and loads[-1][1] == delivery.name:
            return
        number, highest = (loads[-1][0] + 1, loads[-1][2]) if loads else (1, 0)
        calendar = self._write(self._calendar(delivery.orders, bool(loads)), "dim_date", version)
        rows = {"dim_customer": delivery.customers, "dim_product": delivery.products, "dim_seller": delivery.sellers}
        tables = {}
        for name, (natural, key) in DIMENSIONS.items():
            known = self.dimension(name) if loads else None
            tables[name] = self._write(merged_dimension(known, W.dimension_attributes(name, rows[name]), natural, key), name, version)
            gate(violations(tables[name], name, W.DIMENSION_RULES[name], written=True))
        keyed = [tables[name] for name in DIMENSIONS]
        known = self.fact().select(*ITEM, "order_item_sk", "first_load", F.col("purchase_date_key").alias("_before"))
        delivered = stored(W.fact_rows(delivery.items, delivery.orders, *keyed).join(known, ITEM, "left"), "delivered-items")
        replaced = delivered.where(F.col("order_item_sk").isNotNull())
        fresh = dense_key(delivered.where(F.col("order_item_sk").isNull()).drop("order_item_sk"), ITEM, "order_item_sk").withColumns(
            {"order_item_sk": F.col("order_item_sk") + F.lit(highest), "first_load": F.lit(number)})
        # Made of stored rows without a shuffle, so it is not stored again.
        changed = replaced.unionByName(fresh).drop("_before").withColumn("last_load", F.lit(number))
        with_order = delivery.items.select("order_id").join(delivery.orders.select("order_id"), "order_id", "left_semi").count()
        gate(W.fact_violations(W.FactBuild(changed, with_order, changed.count()), *keyed, calendar))
        dates = delivered.select("purchase_date_key").union(replaced.select("_before"))
        touched = {row[0] for row in dates.select(F.expr("purchase_date_key div 100").cast("int")).distinct().collect()}
        merged = self.fact(touched).join(replaced.select("order_item_sk"), "order_item_sk", "left_anti").unionByName(changed)
        _, folder = self.lake.write_version(W.layout_fact(merged), "warehouse", FACT, ["purchase_month"], version=version)
        written = {row[0]: version for row in self.spark.read.schema("purchase_month int").parquet(folder).distinct().collect()}
        months = {month: found for month, found in self._months().items() if month not in touched} | written
        self._write(self.spark.createDataFrame(sorted(months.items()), "purchase_month int, version string"), MONTHS, version)
        highest = max(highest, changed.agg(F.max("order_item_sk")).first()[0] or 0)
        self._write(self.spark.createDataFrame([*loads, (number, delivery.name, highest)], "number int, delivery string, highest_key bigint"), LOADS, version)
        self.lake.commit_together(self.spark, "warehouse", version)

    def _calendar(self, orders: DataFrame, loaded: bool) -> DataFrame:
        """The calendar, widened to the delivery's dates."""
        ends = self.dimension("dim_date").agg(F.min("full_date"), F.max("full_date")).first() if loaded else ()
        return W.dim_date(self.spark, *W.calendar_span(orders, *ends))

    def _write(self, df: DataFrame, name: str, version: str) -> DataFrame:
        conformed = W.conform(df, name) if name in W.WAREHOUSE_DDL else df
        _, folder = self.lake.write_version(conformed, "warehouse", name, version=version)
        return self.spark.read.schema(conformed.schema).parquet(folder)

    def items(self) -> DataFrame:
        """Every item with the ids behind its keys and ``change``: what the latest
        load did to it (``new``, ``updated`` or ``kept``)."""
        latest = self.loads()[-1][0]
        change = F.when(F.col("last_load") < latest, "kept").when(F.col("first_load") == latest, "new").otherwise("updated")
        found = self.fact()
        for name, (natural, key) in DIMENSIONS.items():
            ids = self.dimension(name).select(natural, key)
            found = found.join(W.to_every_task(ids) if name == "dim_seller" else ids, key)
        return found.select(*ITEM, "customer_id", "product_id", "seller_id", *W.FACT_COLUMNS[6:], change.alias("change"))
