"""Hand-computed cases over small frames the tests build, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from quotelake.functions.timekeys import parse_run_time, previous_hour
from quotelake.operators import ingest, pairs, reports, rollup, versions
from quotelake.schemas import QUOTE_RESPONSES
from quotelake.sources.workspace import run_database

UTC = dt.timezone.utc


def _bar(t, high, low, open_):
    out = {"time": t, "high": high, "low": low}
    if open_ is not None:
        out["open"] = open_
    out.update({"volumefrom": 1.0, "volumeto": 2.0, "close": high, "conversionType": "direct", "conversionSymbol": ""})
    return out


def _body(status, bars):
    return json.dumps({"Response": status, "Message": "", "Data": {"Aggregated": False, "Data": bars}})


# Made-up quote-service answers for BTC/EUR at 2024-01-01 10:00 and 10:01 UTC.
GOOD = [_bar(1704103200, 102, 98, 100), _bar(1704103260, 106, 100, 101)]
BODIES = [
    (1, _body("Success", GOOD), None),
    (2, '{"Response":"Error","Data":{}}', None),
    (3, _body("success", GOOD), None),
    (4, "<html>", None),
    (5, '{"Response":"Success","Data":{"Data":[]}}', None),
    (6, None, "connection reset"),
    (7, _body("Success", list(reversed(GOOD))), None),
    (8, _body("Success", [GOOD[0], _bar(1704103260, 106, 100, None)]), None),
    (9, "\n  " + _body("Success", GOOD) + " \r\n", None),
    (10, _body("Success", GOOD)[:60], None),
]


def _responses(spark):
    rows = [
        (rid, dt.datetime(2024, 1, 1, 10, 1, tzinfo=UTC), "BTC", "EUR", "u", dt.datetime(2024, 1, 1, 10, 1, 2, tzinfo=UTC),
         200 if body else None, body, err, 1)
        for rid, body, err in BODIES
    ]
    return spark.createDataFrame(rows, QUOTE_RESPONSES)


def test_gate_reasons(spark):
    got = {r["response_id"]: r["reason"] for r in ingest.response_gate(_responses(spark)).collect()}
    assert got == {
        1: None, 2: "bad_status", 3: "bad_status", 4: "malformed", 5: "no_bars",
        6: "fetch_failed", 7: None, 8: None, 9: None, 10: "malformed",
    }


def test_latest_bar_goes_by_position(spark):
    got = {r["response_id"]: r for r in ingest.latest_bar(_responses(spark)).collect()}
    assert set(got) == {1, 7, 8, 9}
    assert got[1]["time"] == dt.datetime(2024, 1, 1, 10, 1) and got[1]["high"] == 106.0
    assert got[7]["time"] == dt.datetime(2024, 1, 1, 10, 0)
    assert got[8]["open"] is None and got[8]["high"] == 106.0


def test_strict_gate_fails_the_run(spark):
    import pytest

    with pytest.raises(Exception, match="rejected quote response"):
        ingest.response_gate(_responses(spark), strict=True).collect()


# The golden bars: two currencies of BTC, an hour edge, a day edge and a null high.
GOLDEN = [
    ("2024-01-01 10:00:00", 102, 98, 100, "BTC", "EUR"),
    ("2024-01-01 10:01:00", 106, 100, 101, "BTC", "EUR"),
    ("2024-01-01 10:59:00", 110, 105, 108, "BTC", "EUR"),
    ("2024-01-01 11:00:00", 104, 99, 100, "BTC", "EUR"),
    ("2024-01-01 10:00:00", 120, 110, 115, "BTC", "USD"),
    ("2024-01-01 23:59:00", 11, 9, 10, "ETH", "EUR"),
    ("2024-01-02 00:00:00", 14, 10, 12, "ETH", "EUR"),
    ("2024-01-02 00:01:00", None, 12, 13, "ETH", "EUR"),
]


def _golden(spark):
    rows = [(t, *[None if v is None else float(v) for v in (h, lo, o)], c, q) for t, h, lo, o, c, q in GOLDEN]
    df = spark.createDataFrame(rows, "t string, high double, low double, open double, coin string, currency string")
    return df.select(F.col("t").cast("timestamp").alias("time"), "high", "low", "open", "coin", "currency")


def test_golden_rollup_and_tiles(spark):
    hourly = rollup.hourly_rollup(_golden(spark))
    got = {(str(r["time"]), r["coin"], r["currency"]): (r["avg_high_price"], r["avg_low_price"], r["avg_open_price"])
           for r in hourly.collect()}
    assert got == {
        ("2024-01-01 10:00:00", "BTC", "EUR"): (106.0, 101.0, 103.0),
        ("2024-01-01 11:00:00", "BTC", "EUR"): (104.0, 99.0, 100.0),
        ("2024-01-01 10:00:00", "BTC", "USD"): (120.0, 110.0, 115.0),
        ("2024-01-01 23:00:00", "ETH", "EUR"): (11.0, 9.0, 10.0),
        ("2024-01-02 00:00:00", "ETH", "EUR"): (14.0, 11.0, 12.5),
    }
    counts = {(r["coin"], r["currency"]): r["records"] for r in reports.coin_record_count(hourly).collect()}
    assert counts == {("BTC", "EUR"): 2, ("BTC", "USD"): 1, ("ETH", "EUR"): 2}
    ext = {(r["coin"], r["currency"]): (r["max_price"], r["min_price"]) for r in reports.pair_price_extremes(hourly).collect()}
    assert ext[("BTC", "EUR")] == (106.0, 99.0) and ext[("ETH", "EUR")] == (14.0, 9.0)
    daily = {(str(r["day"]), r["coin"]): r["max_price"] for r in reports.daily_max_price(hourly).collect() if r["coin"] == "ETH"}
    assert daily == {("2024-01-01", "ETH"): 11.0, ("2024-01-02", "ETH"): 14.0}
    series = [r["price"] for r in reports.hourly_price_series(hourly).collect()]
    assert series == [103.0, 100.0, 115.0, 10.0, 12.5]
    assert reports.date_range_filter(hourly, "2024-01-01", "2024-01-01").count() == 4


def test_scaled_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("2024-01-01 10:00:00", 0.125, 0.005, -0.125, "X", "EUR"), ("2024-01-01 10:01:00", None, 0.004, None, "X", "EUR")],
        "t string, high double, low double, open double, coin string, currency string",
    ).select(F.col("t").cast("timestamp").alias("time"), "high", "low", "open", "coin", "currency")
    row = rollup.hourly_rollup(df, price_scale=2).first()
    assert (row["avg_high_price"], row["avg_low_price"], row["avg_open_price"]) == (0.13, 0.005, -0.13)


def test_run_time_parsing(spark):
    texts = ["2024-03-01 00:10", "2026-11-31 05:10", " 2026-11-01 00:10", "2026-11-01T00:10", "2026-11-01 00:10:00", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "run_time string")
    got = [r["h"] for r in df.select(previous_hour(parse_run_time("run_time")).alias("h")).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 23, 0)
    assert got[1:] == [None] * 6


def test_version_choice_ties(spark):
    rows = [
        ("2024-01-01 10:00:00", 1.0, 1.0, 1.0, "2024-01-01 10:00:05"),
        ("2024-01-01 10:00:00", 2.0, 1.0, 1.0, "2024-01-01 10:00:09"),
        ("2024-01-01 10:00:00", None, 5.0, 1.0, "2024-01-01 10:00:09"),
        ("2024-01-01 10:01:00", None, 1.0, 1.0, "2024-01-01 10:01:05"),
    ]
    df = spark.createDataFrame(rows, "t string, high double, low double, open double, f string").select(
        F.col("t").cast("timestamp").alias("time"), "high", "low", "open",
        F.lit("BTC").alias("coin"), F.lit("EUR").alias("currency"), F.col("f").cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("timestamp").alias("slot"),
    )
    got = {str(r["time"]): r["high"] for r in versions.latest_version(df).collect()}
    assert got == {"2024-01-01 10:00:00": 2.0, "2024-01-01 10:01:00": None}
    first = {str(r["time"]): r["high"] for r in versions.first_arrival(df).collect()}
    assert first == {"2024-01-01 10:00:00": 1.0, "2024-01-01 10:01:00": None}


def test_pair_list_issues(spark):
    # Made-up pair list: a lower-case relisting overlapping the original, and a later one that does not.
    rows = [
        (1, "ABC", "EUR", "2024-01-01 00:00:00", None),
        (2, "abc ", "EUR", "2024-01-02 00:00:00", "2024-01-03 00:00:00"),
        (3, "XYZ", "USD", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
        (4, "XYZ", "USD", "2024-01-02 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "pair_id long, coin string, currency string, a string, r string").select(
        "pair_id", "coin", "currency", F.col("a").cast("timestamp").alias("added_at"), F.col("r").cast("timestamp").alias("removed_at")
    )
    got = sorted((r["pair_id"], r["issue"]) for r in pairs.pair_list_check(df).collect())
    assert got == [(1, "duplicate_listing"), (2, "duplicate_listing"), (2, "untidy_text")]


def test_retention_cutoff(spark):
    from quotelake.plans import lakejobs
    from quotelake.sources.workspace import run_database

    table = f"{run_database(spark, 'retention_cutoff')}.stored_lake"
    days = ["2024-01-11", "2024-01-12"]
    stored = spark.createDataFrame([(d,) for d in days], "d string").select(
        F.to_timestamp(F.concat("d", F.lit(" 12:00:00"))).alias("time"),
        *[F.lit(1.0).alias(c) for c in ("high", "low", "open")],
        F.lit("BTC").alias("coin"), F.lit("EUR").alias("currency"),
        F.to_timestamp(F.concat("d", F.lit(" 12:00:00"))).alias("slot"),
        F.to_timestamp(F.concat("d", F.lit(" 12:00:01"))).alias("fetched_at"),
        F.col("d").cast("date").alias("dt"), F.lit(12).alias("hr"),
        F.lit("f").alias("source_file"), F.lit(0).cast("long").alias("__index_level_0__"),
    )
    lakejobs.load_stored_lake(spark, stored, table)
    dropped = lakejobs.expire_by_bar_date(spark, table, dt.date(2024, 2, 10), 30)
    assert dropped == [dt.date(2024, 1, 11)]
    assert [str(r["dt"]) for r in spark.table(table).collect()] == ["2024-01-12"]


def test_stream_late_sequence(spark):
    from quotelake.streaming import rollup as stream_rollup

    base = tempfile.mkdtemp(prefix="run-stream-")
    schema = "time timestamp, coin string, currency string, high double, low double, open double, slot timestamp, fetched_at timestamp"
    names = stream_rollup.RollupTables.of(run_database(spark, "late_sequence"))
    runs = [
        [("10:00", 10.0), ("10:01", 20.0), ("10:01", 20.0)],
        [("11:30", 1.0)],
        [("10:30", 30.0)],
        [("12:15", 2.0)],
        [("10:45", 999.0)],
    ]
    for i, bars in enumerate(runs):
        rows = [(f"2024-01-01 {t}:00", h, f"2024-01-01 12:{i:02d}:00") for t, h in bars]
        df = spark.createDataFrame(rows, "t string, high double, f string").select(
            F.col("t").cast("timestamp").alias("time"), F.lit("BTC").alias("coin"), F.lit("EUR").alias("currency"),
            "high", F.col("high").alias("low"), F.col("high").alias("open"), F.col("f").cast("timestamp").alias("slot"), F.col("f").cast("timestamp").alias("fetched_at"),
        )
        df.coalesce(1).write.parquet(os.path.join(base, "src", f"part-{i:04d}"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(base, "src", "*"))
        stream_rollup.start_hourly_rollup(spark, stream, names, os.path.join(base, "ck")).awaitTermination()
        stored = [(str(r["time"]), r["avg_high_price"]) for r in spark.table(names.hourly).collect()]
        assert stored == ([] if i < 3 else [("2024-01-01 10:00:00", 20.0)])
    assert [(str(r["time"]), r["lateness"]) for r in spark.table(names.late).collect()] == [("2024-01-01 10:45:00", 300)]
    # The same batch again, as after a stop, changes neither table.
    again = spark.read.schema(schema).parquet(os.path.join(base, "src", "part-0004"))
    stream_rollup.take_batch(again, 4, names)
    assert spark.table(names.late).count() == 1 and spark.table(names.hourly).count() == 1
    stream_rollup.close_open_hours(spark, names)
    assert {str(r["time"])[11:13] for r in spark.table(names.hourly).collect()} == {"10", "11", "12"}
