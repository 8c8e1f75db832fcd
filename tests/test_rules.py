"""Hand-made rows for the rules that are easy to get slightly wrong. All bodies and listings are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.functions import payload, timekeys
from quotelake.operators.pairs import pair_list_check
from quotelake.sources import lake as lake_store
from quotelake.sources.workspace import run_database

BAR = '{"time": 1704103200, "high": 2.0, "low": 1.0, "open": 1.5}'
GOOD = f'{{"Response": "Success", "Data": {{"Data": [{BAR}]}}}}'

BODIES = [
    (GOOD, None),
    (f" {GOOD}\n", None),
    (GOOD.replace("1.5", '"1.5"'), None),
    (GOOD.replace("1704103200", "1704103200.0"), None),
    (GOOD.replace('"Response"', '"Note": 1, "Note": 2, "Response"'), None),
    (GOOD + "{}", "malformed"),
    (GOOD + ", {}", "malformed"),
    (GOOD + "}", "malformed"),
    (GOOD.replace('"', "'"), "malformed"),
    (GOOD.replace("1.5", "NaN"), "malformed"),
    ("[1]", "malformed"),
    ("", "malformed"),
    (None, "fetch_failed"),
    ('{"Response": "Success", "Data": []}', "no_bars"),
    ('{"Response": "Error", "Data": []}', "bad_status"),
    ('{"Response": 5}', "bad_status"),
]


def test_bodies(spark):
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, body string")
    found = payload.gate(rows).select("i", "reason", payload.status().alias("status"), payload.bars()[0].alias("bar")).collect()
    assert {r.i: r.reason for r in found} == {i: reason for i, (_, reason) in enumerate(BODIES)}
    assert {tuple(r.bar) for r in found if r.i < 5} == {(1704103200, 2.0, 1.0, 1.5)}
    assert found[-1].status is None


def test_slot_keys_do_not_follow_summer_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        slot = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp())))
        row = spark.range(1).select(*(c.alias(k) for k, c in timekeys.slot_keys(slot).items())).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026-03-08", "02", "2026-03-08-02-30")


def test_run_times_end_with_the_minute(spark):
    rows = spark.createDataFrame([("2026-11-02 05:10",), ("2026-11-02 05:10\n",)], "t string")
    assert [r.ok for r in rows.select(timekeys.parse_run_time("t").isNotNull().alias("ok")).collect()] == [True, False]
    assert timekeys.parse_run_time_text("2026-11-02 05:10\n") is None


def test_empty_listings_duplicate_nothing(spark):
    day = dt.datetime(2026, 11, 1)
    rows = [(1, "A", "EUR", day, None), (2, "A", "EUR", day + dt.timedelta(days=1), day + dt.timedelta(days=1))]
    pairs = spark.createDataFrame(rows, "pair_id long, coin string, currency string, added_at timestamp, removed_at timestamp")
    assert pair_list_check(pairs).collect() == []


@pytest.fixture
def lake(spark):
    start = dt.datetime(2026, 11, 1)
    rows = [(start + dt.timedelta(hours=h), 1.0, 1.0, 1.0, "A", "EUR", start, start + dt.timedelta(days=9)) for h in range(12)]
    return spark.createDataFrame(
        rows, "time timestamp, high double, low double, open double, coin string, currency string, slot timestamp, fetched_at timestamp"
    )


def hour(h: int) -> dt.datetime:
    return dt.datetime(2026, 11, 1, h, tzinfo=dt.timezone.utc)


def _answers(spark, rows):
    """Made-up answers: id, coin and body, all for one slot."""
    slot = F.timestamp_seconds(F.lit(1704103200))
    return spark.createDataFrame(rows, "response_id bigint, coin string, body string").select(
        "*", F.lit("EUR").alias("currency"), slot.alias("slot"), slot.alias("fetched_at")
    )


def test_import_reads_the_hour_folders_asked_for_and_no_file_twice(spark, tmp_path):
    bar = spark.sql("SELECT timestamp_seconds(1704103200) AS time, 2D AS high, 1D AS low, 1D AS open, 'AAA' AS coin, 'EUR' AS currency")
    for hour in ("09", "10", "12"):
        bar.coalesce(1).write.parquet(str(tmp_path / "raw" / "2024-01-01" / hour))
    table = f"{run_database(spark, 'plain_folders')}.lake"
    assert len(lake_store.hour_folders(spark, str(tmp_path), "2024-01-01/10", "2024-01-01/11")) == 1
    for _ in range(2):
        lake_store.import_minute_files(spark, str(tmp_path), table, "2024-01-01/10")
        lake_store.import_minute_files(spark, str(tmp_path), table, "2024-01-02/00")
    assert spark.table(table).count() == 2
