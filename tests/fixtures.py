"""Small raw tables with the edge cases the cleaning rules must handle.

All ids, names and values are made up for the tests.  Columns a case does
not care about hold any valid value.
"""

from __future__ import annotations

import os

from tests.helpers import write_raw

CUSTOMERS = [
    ("c1", "u1", 1037, "  são paulo ", "sp "),
    ("c2", "u2", 13450, "santa barbara d'oeste", "SP"),
    ("c3", "u3", 13840, "mogi-guacu", "sp"),
    ("c1", "u1", 20000, "rio", "rj"),
]
SELLERS = [
    ("s1", 1037, "  são paulo ", "sp "),
    ("s2", 13450, "santa barbara d'oeste", "SP"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2017-10-02 10:00:00", "2017-10-02 16:00:00", "2017-10-04 10:00:00",
     "2017-10-10 22:00:00", "2017-10-18 00:00:00"),
    ("o2", "c2", "shipped", "2017-10-05 12:00:00", None, None, None, "2017-10-20 00:00:00"),
    ("o3", "c3", "delivered", "2017-11-01 12:00:00", "bad", "2017-11-01 00:00:00", "2017-11-10 12:00:00",
     "2017-11-10 00:00:00"),
]
LIMIT = "2017-10-09 10:00:00"
ORDER_ITEMS = [
    ("o1", 1, "p1", "s1", LIMIT, 100.0, 10.0),
    ("o1", 2, "p2", "s1", LIMIT, 0.0, -5.0),
    ("o1", 2, "p2", "s1", LIMIT, 50.0, 0.0),
    ("o1", 1, "p1", "s1", LIMIT, 999.0, 1.0),
    ("o2", 1, "p3", "s2", LIMIT, 20.0, 5.5),
    ("o3", 1, "p1", "s2", LIMIT, 30.0, 4.5),
    ("o3", 2, "p1", "s2", LIMIT, 10.0, -1.0),
    ("o9", 1, "p1", "s1", LIMIT, 5.0, 1.0),
]
PAYMENTS = [
    ("o1", 1, " Credit_Card ", "2", 5.35),
    ("o1", 2, "voucher", "0", 10.0),
    ("o2", 1, None, "1", 25.5),
    ("o3", 1, "boleto", "x", 34.5),
    ("o3", 0, "boleto", "1", 34.5),
    ("o3", 2, "boleto", "-1", 34.5),
    ("o3", 3, "boleto", "1", 0.0),
    ("o1", 1, "voucher", "1", 9.0),
]
PRODUCTS = [
    ("p1", " Brinquedos ", 20.0, 100.0, 2.0, 100.0, 10.0, 10.0, 10.0),
    ("p2", "brinquedos", 20.0, 100.0, 2.0, 300.0, 10.0, 10.0, 10.0),
    ("p3", None, None, None, None, None, None, None, None),
    ("p4", "brinquedos", 20.0, 100.0, 2.0, 0.0, 10.0, 10.0, 10.0),
    ("p5", "outros", 20.0, 100.0, 2.0, 1000.0, 10.0, 10.0, 10.0),
]
CATEGORIES = [("brinquedos", "toys")]
CREATED = "2017-10-11 00:00:00"
REVIEWS = [
    ("r1", "o1", 5, "  ", " bom ", CREATED, "2017-10-12 12:00:00"),
    ("r1", "o1", 5, None, "bom", CREATED, "2017-10-12 12:00:00"),
    ("r1", "o3", 4, "ok", None, CREATED, "2017-10-10 00:00:00"),
]
GEOLOCATION = [(1037, -23.5, -46.6, "sao paulo", "SP")]

TABLES = {
    "raw_customers": CUSTOMERS, "raw_geolocation": GEOLOCATION, "raw_order_items": ORDER_ITEMS,
    "raw_payments": PAYMENTS, "raw_reviews": REVIEWS, "raw_orders": ORDERS, "raw_products": PRODUCTS,
    "raw_sellers": SELLERS, "raw_categories": CATEGORIES,
}


def write_fixture(spark, raw_dir: str, **overrides) -> str:
    """Write the fixture tables (``overrides`` replaces a table's rows; None
    leaves it out) under ``raw_dir``."""
    os.makedirs(raw_dir, exist_ok=True)
    for table, rows in TABLES.items():
        rows = overrides.get(table, rows)
        if rows is not None:
            write_raw(spark, raw_dir, table, rows)
    return raw_dir
