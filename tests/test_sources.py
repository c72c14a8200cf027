import datetime as dt

import pytest

from statlane.sources import customers, reviews
from statlane.sources.versioned import latest_version
PLAIN = {
    "row_number": "1", "customer_id": "1000", "surname": "Plain", "credit_score": "500", "geography": "North", "gender": "Other",
    "age": "50", "tenure": "5", "balance": "10.0", "num_products": "1", "has_card": "0", "is_active": "0", "estimated_salary": "20.0",
    "exited": "0",
}


def export_line(**fields: str) -> str:
    """A made-up export line: plain values in every field but those given."""
    return ",".join({**PLAIN, **fields}.values())


def _extracts(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, age int, extracted_at timestamp")


def test_latest_per_key_with_copies(spark):
    t1, t2 = dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29)
    df = _extracts(spark, [(1, 30, t1), (1, 31, t2), (1, 31, t2), (2, 50, t1), (2, 50, t1)])
    got = sorted(tuple(r) for r in customers.latest_per_key(df).collect())
    assert got == [(1, 31, t2), (2, 50, t1)]


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    t1, t2 = dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29)
    table = str(tmp_path / "current")
    customers.upsert_latest(spark, table, _extracts(spark, [(1, 31, t2), (3, 20, t2)]))
    customers.upsert_latest(spark, table, _extracts(spark, [(1, 30, t1), (2, 40, t1)]))
    once = sorted(tuple(r) for r in latest_version(spark, table).collect())
    customers.upsert_latest(spark, table, _extracts(spark, [(1, 30, t1), (2, 40, t1)]))
    twice = sorted(tuple(r) for r in latest_version(spark, table).collect())
    assert once == twice == [(1, 31, t2), (2, 40, t1), (3, 20, t2)]


def _review_rows(ids, day=1):
    ts = dt.datetime(2024, 1, day)
    return [(i, 4100000017, f"text {i}", i % 2, ts, ts, "web") for i in ids]


REVIEW_DDL = ("review_id long, restaurant_id long, review string, liked int, posted_at timestamp, "
              "received_at timestamp, channel string")


def test_append_new_reviews_once(spark, tmp_path):
    table = str(tmp_path / "reviews")
    first = spark.createDataFrame(_review_rows([1, 2, 2, 3]), REVIEW_DDL)
    reviews.append_new_reviews(spark, table, first)
    again = spark.createDataFrame(_review_rows([3, 4, 4], day=2), REVIEW_DDL)
    out = reviews.append_new_reviews(spark, table, again)
    ids = sorted(r["review_id"] for r in out.collect())
    assert ids == [1, 2, 3, 4]
