"""Kept tables and the live job: repeated, late and revised input. All prices, pairs and answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from quotelake.operators import prices
from quotelake.sources import lake, upkeep
from quotelake.sources.workspace import run_database, session_conf

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 11, 2, 12, tzinfo=UTC)
ROWS = "time timestamp, high double, low double, open double, coin string, currency string, slot timestamp, fetched_at timestamp, dt date, hr int"


def bar(minute: int, price: float | None, fetched: int, hour: int):
    """A bar of ``minute`` past noon, fetched ``fetched`` minutes past noon, in the folder of ``hour``."""
    at = NOON + dt.timedelta(minutes=fetched)
    return (NOON + dt.timedelta(minutes=minute), price, price, price, "AAA", "EUR", at, at, NOON.date(), hour)


def test_changes_and_means_follow_late_and_repeated_folders(spark):
    names = upkeep.KeptTables.of(run_database(spark, "test_upkeep"))
    first = spark.createDataFrame([bar(0, 1.0, 1, 12), bar(1, 3.0, 2, 12)], ROWS)
    # A revision, an older version that arrives late, and a null in place of a price.
    second = spark.createDataFrame([bar(0, 5.0, 70, 13), bar(1, 9.0, 0, 13)], ROWS)
    third = spark.createDataFrame([bar(1, None, 130, 14)], ROWS)
    for rows in (first, second, second, third, first):
        upkeep.load_folders(spark, rows, names)
    changes = sorted((r["hr"], r["change"], r["time"].minute, r["high"]) for r in spark.table(names.changes).collect())
    assert changes == [(12, "insert", 0, 1.0), (12, "insert", 1, 3.0), (13, "update", 0, 5.0), (14, "update", 1, None)]
    means = {r["period"]: (r["n_bars"], r["avg_high_price"]) for r in upkeep.period_means(spark.table(names.hours)).collect()}
    assert means == {"hour": (2, 5.0), "day": (2, 5.0), "month": (2, 5.0)}


def test_followed_bars_lie_in_ranges_of_hours(spark):
    """Each task holds a stretch of hours of its own, so that it can write its bars without moving them again."""
    rows = spark.createDataFrame([bar(60 * h, 1.0, 60 * h, 12) for h in range(48)], ROWS)
    current = rows.select(*upkeep.KEY, "fetched_at", *upkeep.PRICES, "slot").limit(0)
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        followed = upkeep.follow_folders(current, rows).select("time", F.spark_partition_id().alias("task")).collect()
    tasks = [r["task"] for r in sorted(followed, key=lambda r: r["time"])]
    assert len(tasks) == 48 and len(set(tasks)) > 1
    assert tasks == sorted(tasks)


def test_stored_rows_stay_where_they_are_when_a_batch_comes(spark):
    stored, batch = (spark.range(n).withColumn("dt", F.date_add(F.lit("2026-11-01"), F.col("id").cast("int"))) for n in (9, 2))
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        touched = lake._touched(stored, batch, ["dt"])
        plan = touched._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["id"] for r in touched.collect()) == [0, 1]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_correlation_of_coins_that_move_together(spark):
    hours = [NOON + dt.timedelta(hours=h) for h in range(4)]
    table = {"AAA": [1.0, 2.0, 1.0, 3.0], "BBB": [10.0, 20.0, 10.0, 30.0], "CCC": [1.0, 2.0, 4.0, 8.0], "DDD": [1.0, 0.0, 1.0, 2.0]}
    rows = [(t, c, p, p, p, "EUR") for c, ps in table.items() for t, p in zip(hours, ps, strict=True)]
    hourly = spark.createDataFrame(
        rows, "time timestamp, coin string, avg_high_price double, avg_low_price double, avg_open_price double, currency string"
    )
    found = {(r["coin_a"], r["coin_b"]): (r["hours"], r["correlation"]) for r in prices.return_correlation(hourly).collect()}
    assert found.keys() == {("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "CCC")}
    assert found["AAA", "BBB"][0] == 3 and abs(found["AAA", "BBB"][1] - 1) < 1e-9
    assert found["AAA", "CCC"] == (3, None)


def _body(slot: pd.Timestamp, price: float) -> str:
    data = [{"time": int(slot.timestamp()), "high": price, "low": price, "open": price}]
    return json.dumps({"Response": "Success", "Data": {"Data": data}})


def made_up_service(batch: pd.DataFrame) -> pd.DataFrame:
    """The first try for BBB fails, all else is answered at once."""
    failed = (batch["coin"] == "BBB") & (batch["attempt"] == 1)
    bodies = [None if f else _body(s.tz_localize("UTC"), 2.0) for f, s in zip(failed, batch["slot"], strict=True)]
    return pd.DataFrame(
        {"status_code": [None if f else 200 for f in failed], "body": bodies, "error": ["timeout" if f else None for f in failed],
         "fetched_at": batch["slot"] + pd.Timedelta(seconds=5)}
    )
