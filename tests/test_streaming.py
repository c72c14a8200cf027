"""Streams keep every row once over many batches, write only what a batch changes, and survive a stop inside one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from statlane.session import output_dir
from statlane.streaming import jobs

REVIEW_DDL = ("review_id long, restaurant_id long, review string, liked int, posted_at timestamp, "
              "received_at timestamp, channel string")
CUSTOMER_DDL = ("line_no int, customer_id long, surname string, credit_score int, geography string, gender string, "
                "age int, tenure int, balance double, num_products int, has_card int, is_active int, "
                "estimated_salary double, exited int, extracted_at timestamp")


def _deliver(spark, source, ids, day, review="text {}"):
    """One more file of made-up reviews."""
    ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    rows = [(i, 4100000017, review.format(i), None, ts, ts, None) for i in ids]
    spark.createDataFrame(rows, REVIEW_DDL).coalesce(1).write.mode("append").parquet(f"{source}/restaurant_reviews.parquet")


def _extract(spark, source, ages, day):
    """One more file of made-up customers, given as {customer_id: age}."""
    ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    rows = [(1, key, "N", 600, "France", "Male", age, 1, 0.0, 1, 1, 1, 9.5, 0, ts) for key, age in ages.items()]
    spark.createDataFrame(rows, CUSTOMER_DDL).coalesce(1).write.mode("append").parquet(f"{source}/bank_customers.parquet")


def _ids(df):
    return sorted(r["review_id"] for r in df.collect())


def test_review_stream_ingest_survives_restart(spark, tmp_path):
    source = str(tmp_path)
    _deliver(spark, source, [1, 2, 2, 3], 1)
    assert _ids(jobs.review_stream_ingest(spark, source)) == [1, 2, 3]
    # Late and repeated deliveries arrive as a new file; the restarted job resumes.
    _deliver(spark, source, [3, 4, 4, 5], 40)
    assert _ids(jobs.review_stream_ingest(spark, source)) == [1, 2, 3, 4, 5]
    assert _ids(jobs.review_stream_ingest(spark, source)) == [1, 2, 3, 4, 5]


def _stop_in_batch(monkeypatch, number):
    """Let a batch fail once its rows are written but not yet committed."""
    mark = jobs.write_text

    def failing(spark, path, text):
        if f"batch_{number:09d}" in path:
            raise RuntimeError("stopped inside a batch")
        mark(spark, path, text)

    monkeypatch.setattr(jobs, "write_text", failing)


def test_term_counts_after_a_stop_inside_a_batch(spark, tmp_path, monkeypatch):
    source = str(tmp_path)
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{source}/stop_words.parquet")
    _deliver(spark, source, [1, 2], 1, "the soup")
    _deliver(spark, source, [2, 3], 2, "soup soup bread")
    _deliver(spark, source, [3, 4], 3, "bread")
    with monkeypatch.context() as patch:
        _stop_in_batch(patch, 1)
        with pytest.raises(StreamingQueryException):
            jobs.review_stream_term_counts(spark, source, max_files=1)
    counts = jobs.review_stream_term_counts(spark, source, max_files=1)
    # Review 1 and 2: soup; review 3: soup soup bread; review 4: bread.
    assert {r["term"]: (r["occurrences"], r["reviews"]) for r in counts.collect()} == {"soup": (4, 3), "bread": (2, 2)}


@pytest.mark.parametrize("whole_every", [2, 32])
def test_upsert_writes_only_changes_between_whole_tables(spark, tmp_path, monkeypatch, whole_every):
    monkeypatch.setattr(jobs, "WHOLE_EVERY", whole_every)
    source = str(tmp_path)
    _extract(spark, source, {1: 30, 2: 40, 3: 50}, 10)
    _extract(spark, source, {2: 41}, 20)
    _extract(spark, source, {1: 29, 4: 60}, 5)  # late: an older row of customer 1
    with monkeypatch.context() as patch:
        _stop_in_batch(patch, 2)
        with pytest.raises(StreamingQueryException):
            jobs.customer_stream_upsert(spark, source, max_files=1)
    current = jobs.customer_stream_upsert(spark, source, max_files=1)
    assert {r["customer_id"]: r["age"] for r in current.collect()} == {1: 30, 2: 41, 3: 50, 4: 60}
    table = output_dir(spark, source, "customer_stream_upsert", "table")
    sizes = Counter({k: spark.read.parquet(f"{table}/batch_{k:09d}/data").count() for k in range(3)})
    assert sizes == ({0: 3, 1: 3, 2: 2} if whole_every == 2 else {0: 3, 1: 1, 2: 2})
