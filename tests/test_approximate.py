"""Approximate profiles and imputation against exact brute-force answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake import catalog
from marketlake.plans import cleaning as C
from marketlake.plans.jobs import LakeJobs, clean_frame
from marketlake.sources.lake import Lake
from marketlake.sources.raw import RawSource


@pytest.fixture(scope="module")
def raw_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_cardinality_within_ten_percent(spark, raw_dir):
    approx = {(r["table_name"], r["column_name"]): (r["non_null"], r["approx_distinct_count"])
              for r in catalog.approx_profile_cardinality(spark, raw_dir).collect()}
    exact = {(r["table_name"], r["column_name"]): (r["non_null"], r["distinct_count"])
             for r in catalog.profile_cardinality(spark, raw_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, (n, est) in approx.items():
        n_exact, d = exact[key]
        assert n == n_exact
        assert abs(est - d) <= 0.1 * d, key
        assert (est == 0) == (n == 0)


def _rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    v = np.sort(values)
    n = len(v)
    target = p * (n - 1) + 1
    ranks = np.nonzero(v == q)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_approx_quartiles_land_near_the_exact_rank(spark, raw_dir):
    tables = catalog.raw_tables(spark, raw_dir)
    for r in catalog.approx_profile_quartiles(spark, raw_dir).collect():
        df = tables[r["table_name"]]
        c = r["column_name"]
        vals = np.array([x[0] for x in df.select(F.col(c).cast("double")).where(
            F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).collect()], dtype=float)
        assert r["value_count"] == len(vals)
        if len(vals) == 0:
            assert r["q1"] is None and r["median"] is None and r["q3"] is None
            continue
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert _rank_ok(vals, q, p), (r["table_name"], c, p)


def test_approx_imputation_only_changes_filled_sizes(spark, raw_dir):
    jobs = LakeJobs(spark, RawSource(raw_dir), Lake(""))
    staged = {"products": jobs.staged_raw("products"), "categories": jobs.staged_raw("categories")}
    exact = {r["product_id"]: r.asDict() for r in clean_frame("products", staged).drop("_loaded_at").collect()}
    approx = {r["product_id"]: r.asDict() for r in
              catalog.approx_product_imputation(spark, raw_dir).drop("_loaded_at").collect()}
    assert exact.keys() == approx.keys()
    prepared = {r["product_id"]: r.asDict() for r in
                C.prepare_products(staged["products"], staged["categories"]).collect()}
    pools = {}
    for pid, row in prepared.items():
        for c in C.PRODUCT_SIZES:
            if row[c] is not None:
                pools.setdefault((row["product_category_name"], c), []).append(row[c])
                pools.setdefault((None, c), []).append(row[c])
    for pid, row in approx.items():
        for k, v in row.items():
            if k not in C.PRODUCT_SIZES:
                assert v == exact[pid][k], (pid, k)
        for c in C.PRODUCT_SIZES:
            if prepared[pid][c] is not None:
                assert row[c] == prepared[pid][c]
            else:
                pool = pools.get((prepared[pid]["product_category_name"], c)) or pools[(None, c)]
                assert row[c] > 0 and _rank_ok(np.array(pool), row[c], 0.5), (pid, c)
