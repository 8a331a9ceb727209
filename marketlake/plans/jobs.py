"""Running the jobs against the table store: staging, cleaning, calendar,
warehouse and the full refresh.

Every job validates its table before replacing it, so a failed rule leaves
the stored table as it was.  Each job rebuilds its table in full from the
layer before it and produces the same rows every time, so a refresh stopped
at any point is repaired by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.validate import ValidationError, gate, violations
from marketlake.plans import cleaning as C
from marketlake.plans import warehouse as W
from marketlake.schemas import RAW_TABLES, STAGING_NAME
from marketlake.sources.lake import Lake, new_version
from marketlake.sources.raw import RawSource
from marketlake.sources.staging import ingest_staging, run_concurrently, staged

CLEAN_TABLES = ["customers", "sellers", "orders", "order_items", "payments", "products", "reviews"]
WAREHOUSE_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_seller", "fact_order_items"]

_RAW_OF = {"customers": "raw_customers", "sellers": "raw_sellers", "orders": "raw_orders",
           "order_items": "raw_order_items", "payments": "raw_payments", "products": "raw_products",
           "reviews": "raw_reviews", "categories": "raw_categories", "geolocation": "raw_geolocation"}


# Jobs that count what their rules remove while they clean.
COUNTING = ("order_items", "payments", "products")


def clean_frame(table: str, inputs: dict[str, DataFrame], median: str = "exact", seen: Observation | None = None) -> DataFrame:
    """The cleaned rows of ``table`` from its staged inputs (keyed by staging
    name), before any check.  ``seen`` receives the counts of a job in ``COUNTING``."""
    if table == "products":
        return C.clean_products(inputs["products"], inputs["categories"], median, seen)
    if table in COUNTING:
        return {"order_items": C.clean_order_items, "payments": C.clean_payments}[table](inputs[table], seen)
    fn = {"customers": C.clean_customers, "sellers": C.clean_sellers, "orders": C.clean_orders,
          "reviews": C.clean_reviews}[table]
    return fn(inputs[table])


def check_types(df: DataFrame, table: str) -> None:
    """The timestamp columns of a clean table must be typed as timestamps."""
    types = dict(df.dtypes)
    bad = [c for c in C.TIMESTAMP_COLUMNS.get(table, []) if not types.get(c, "").startswith("timestamp")]
    if bad:
        raise ValidationError(f"{table}: not typed as timestamp: {bad}")


@dataclass
class LakeJobs:
    """The raw feed, the table store and the jobs between them."""

    spark: SparkSession
    raw: RawSource
    lake: Lake
    parallelism: int = 8
    _dashboard: DataFrame | None = field(default=None, repr=False)
    _laid_out: DataFrame | None = field(default=None, repr=False)
    _frames: dict = field(default_factory=dict, repr=False)

    # ------------------------------------------------------------------ inputs

    def staged_raw(self, staging_name: str, loaded_at: datetime | None = None) -> DataFrame:
        """A raw table as staging holds it, computed from the raw file without
        writing (for reports that only need the rows)."""
        return staged(self.spark, self.raw, _RAW_OF[staging_name], loaded_at)

    def staging(self, staging_name: str) -> DataFrame:
        return self.lake.read(self.spark, "staging", staging_name)

    def clean(self, table: str) -> DataFrame:
        return self.lake.read(self.spark, "clean", table)

    def warehouse(self, table: str) -> DataFrame:
        """A stored warehouse table.  The frame (and so its file listing) is
        kept until a load replaces the table."""
        if table not in self._frames:
            self._frames[table] = self.lake.read(self.spark, "warehouse", table)
        return self._frames[table]

    # ------------------------------------------------------------------ jobs

    def ingest(self, loaded_at: datetime | None = None, tables: list[str] | None = None) -> DataFrame:
        """Load raw tables (all nine unless ``tables`` names staging tables) into staging."""
        raw_tables = None if tables is None else [_RAW_OF[t] for t in tables]
        return ingest_staging(self.spark, self.raw, self.lake, loaded_at, raw_tables, self.parallelism)

    def clean_job(self, table: str, median: str = "exact") -> int:
        """Clean one staging table, validate it and replace the clean table.
        Returns the number of rows in the new table.  Jobs in ``COUNTING`` also
        write ``<table>_removed``: rows (for products: sizes) removed per rule."""
        inputs = {table: self.staging(table)}
        if table == "products":
            inputs["categories"] = self.staging("categories")
            C.require_single_translations(inputs["categories"])
        seen = Observation() if table in COUNTING else None
        df = clean_frame(table, inputs, median, seen)
        check_types(df, table)
        # The rows are computed and written once, as a version readers do not
        # see; the rules are checked on the written files (only the columns
        # each rule needs are read) and the version is committed only if every
        # rule passes.  A failed check leaves the table as it was.
        written = Observation()
        version, folder = self.lake.write_version(df.observe(written, F.count(F.lit(1)).alias("n")), "clean", table)
        gate(violations(self.spark.read.parquet(folder), table, C.RULES[table], written=True))
        rows = int(written.get["n"])
        if seen is not None:
            removed = dict(seen.get)
            if C.PASSED in removed:
                removed["duplicates"] = removed.pop(C.PASSED) - rows
            self.lake.overwrite(self.spark.createDataFrame(list(removed.items()), "rule string, removed bigint"), "clean", f"{table}_removed")
        self.lake.commit(self.spark, "clean", table, version)
        return rows

    def calendar(self) -> DataFrame:
        """The calendar: the default range widened to the order dates."""
        return W.conform(W.dim_date(self.spark, *W.calendar_span(self.clean("orders"))), "dim_date")

    def calendar_job(self) -> int:
        """Rebuild ``dim_date`` on its own."""
        cal = self.calendar()
        rows = cal.count()
        if rows == 0:
            raise ValidationError("dim_date would be empty")
        self.lake.overwrite(cal, "warehouse", "dim_date")
        self._frames.pop("dim_date", None)
        return rows

    def build_warehouse(self, calendar: DataFrame | None = None) -> dict[str, DataFrame]:
        """Compute and validate the three dimensions and the fact from the
        clean tables and the calendar (the stored one, unless given), without
        writing them."""
        if calendar is None:
            calendar = self.warehouse("dim_date")
        if calendar.isEmpty():
            raise ValidationError("dim_date has no rows; build the calendar first")
        customers, products, sellers = run_concurrently([
            lambda: W.dim_customer(self.clean("customers")),
            lambda: W.dim_product(self.clean("products")),
            lambda: W.dim_seller(self.clean("sellers")),
        ], self.parallelism)
        build = W.fact_order_items(self.clean("order_items"), self.clean("orders"), customers, products, sellers)
        reports = [violations(df, name, W.DIMENSION_RULES[name], written=True)
                   for name, df in (("dim_customer", customers), ("dim_product", products),
                                    ("dim_seller", sellers))]
        reports.append(W.fact_violations(build, customers, products, sellers, calendar))
        report = reports[0]
        for r in reports[1:]:
            report = report.unionByName(r)
        gate(report)
        return {"dim_date": calendar, "dim_customer": customers, "dim_product": products,
                "dim_seller": sellers, "fact_order_items": build.fact}

    def load_warehouse(self, calendar: DataFrame | None = None) -> DataFrame:
        """Full refresh of the star: every check runs before anything is
        written.  The calendar, the dimensions, the fact and its month layout
        (which date slices read) are then written under one version and
        committed together, so a stop leaves the previous warehouse whole.
        Returns ``(table_name, row_count)``; the counts are observed while the
        tables are written."""
        tables = self.build_warehouse(calendar)
        version = new_version()

        def write(name: str) -> int:
            seen = Observation()
            df = W.conform(tables[name], name).observe(seen, F.count(F.lit(1)).alias("n"))
            self.lake.write_version(df, "warehouse", name, version=version)
            return int(seen.get["n"])

        written = run_concurrently([lambda n=n: write(n) for n in WAREHOUSE_TABLES], self.parallelism)
        counts = dict(zip(WAREHOUSE_TABLES, written))
        fact = self.spark.read.parquet(f"{self.lake.table_dir('warehouse', 'fact_order_items')}/{version}")
        self._write_layout(fact, counts["fact_order_items"], version)
        self.lake.commit_together(self.spark, "warehouse", version)
        self._forget_dashboard()
        return self.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")

    def _write_layout(self, fact: DataFrame, rows: int, version: str) -> None:
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Each range partition writes about rows / parts rows, split over the months it spans.
        self.lake.write_version(W.layout_fact(fact, parts), "warehouse", "fact_order_items_by_month", ["purchase_month"],
                                W.layout_write_options(-(-rows // parts)), version)

    def layout_fact(self) -> DataFrame:
        """Write the fact partitioned by purchase month (see
        :func:`marketlake.plans.warehouse.layout_fact`) and read it back."""
        fact, version = self.warehouse("fact_order_items"), new_version()
        self._write_layout(fact, fact.count(), version)
        self.lake.commit(self.spark, "warehouse", "fact_order_items_by_month", version)
        self._frames.pop("fact_order_items_by_month", None)
        back = self.warehouse("fact_order_items_by_month")
        return back.select(*W.FACT_COLUMNS, "purchase_month")

    def dashboard_view(self) -> DataFrame:
        """The sales view for the reports of one session: the star join, into
        whose scans each report's filters and columns are pushed."""
        if self._dashboard is None:
            self._dashboard = self.sales_view()
        return self._dashboard

    def _forget_dashboard(self) -> None:
        self._laid_out = None
        self._frames.clear()
        self._dashboard = None

    def sales_view(self, fact: DataFrame | None = None, purchased=None) -> DataFrame:
        return W.sales_view(fact if fact is not None else self.warehouse("fact_order_items"),
                            self.warehouse("dim_date"), self.warehouse("dim_product"),
                            self.warehouse("dim_customer"), self.warehouse("dim_seller"), purchased)

    def laid_out_fact(self) -> DataFrame:
        """The month-partitioned fact that the load has written.  The frame is
        kept, so its partition listing is made once."""
        if self._laid_out is None:
            self._laid_out = self.warehouse("fact_order_items_by_month").select(*W.FACT_COLUMNS, "purchase_month")
        return self._laid_out

    def sliced_view(self, filters) -> DataFrame:
        """The sales view restricted by the sidebar filters.  A date range is
        applied to the month-partitioned fact first, so only the months in
        range are read; the remaining filters reach the dimension scans."""
        from marketlake.plans.reports import sales_slice

        if filters.start is not None and filters.end is not None:
            view = self.sales_view(self.laid_out_fact(), (filters.start, filters.end))
        else:
            view = self.sales_view()
        return sales_slice(view, filters)

    def refresh(self, loaded_at: datetime | None = None) -> DataFrame:
        """Rebuild staging, clean and warehouse in full, in order.  Returns
        ``(layer, table_name, row_count)`` for every written table."""
        rows = [("staging", r["table_name"], r["row_count"]) for r in self.ingest(loaded_at).collect()]
        cleaned = run_concurrently([lambda t=t: self.clean_job(t) for t in CLEAN_TABLES], self.parallelism)
        rows += [("clean", t, n) for t, n in zip(CLEAN_TABLES, cleaned)]
        rows += [("warehouse", r["table_name"], r["row_count"]) for r in self.load_warehouse(self.calendar()).collect()]
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def staging_names() -> list[str]:
    return [STAGING_NAME[t] for t in RAW_TABLES]


__all__ = ["LakeJobs", "clean_frame", "CLEAN_TABLES", "WAREHOUSE_TABLES", "staging_names"]
