"""Streaming jobs: results against batch equivalents, and restarts that add nothing twice."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tabscope.operators import store


def deliver(spark, folder, rows: list[tuple]) -> None:
    """Add one file of made-up payments: reference, minute of delivery, amount."""
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    spark.createDataFrame([(ref, start + timedelta(minutes=at), 1, start, value, " eur", "POS", 0) for ref, at, value in rows],
                          "txn_ref string, ingest_ts timestamp, merchant_id long, txn_time timestamp, txn_value double, "
                          "currency string, channel string, fraud int").coalesce(1).write.mode("append").parquet(f"{folder}/card_payments.parquet")


def test_latest_per_key_is_order_free(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, 1, "c")], "k int, ts int, v string")
    out = {r["k"]: r["v"] for r in store.latest_per_key(df.repartition(3), ["k"], ["ts"]).collect()}
    assert out == {1: "b", 2: "c"}
