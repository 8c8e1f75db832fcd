"""Missing minutes under listings that overlap, and how the work is dealt out."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.operators import gaps


def _at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute, second, tzinfo=dt.timezone.utc)


@pytest.fixture
def pairs(spark):
    rows = [
        (1, "AA", "EUR", _at(1, 0, 0, 30), _at(1, 1, 2)),
        (2, "AA", "EUR", _at(1, 0, 58), _at(1, 1, 3, 1)),
        (3, "AB", "EUR", _at(2), None),
    ]
    return spark.createDataFrame(rows, "pair_id long, coin string, currency string, added_at timestamp, removed_at timestamp")


@pytest.fixture
def lake(spark):
    times = [("AA", _at(1)), ("AA", _at(1, 0, 59)), ("AA", _at(1, 1, 1, 30)), ("AB", _at(2, 0, 1))]
    return spark.createDataFrame(times, "coin string, time timestamp").selectExpr("coin", "'EUR' AS currency", "time")


def test_listed_hours_are_dealt_out(spark, pairs, lake):
    assert gaps.listed_hours(pairs, lake).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_overlapping_listings_and_bars_between_minutes(pairs, lake):
    found = gaps.missing_minutes(lake, pairs).selectExpr("coin", "unix_seconds(minute) AS s").collect()
    first = int(_at(1).timestamp())
    # In force from 0:01 to 1:03; the bar of 1:01:30 fills no minute.
    expected = [("AA", first + 60 * m) for m in range(1, 64) if m != 59] + [("AB", int(_at(2).timestamp()))]
    assert sorted(map(tuple, found)) == expected


def test_gaps_under_overlapping_listings(pairs, lake):
    runs = gaps.gap_runs(gaps.missing_minutes(lake, pairs)).select("coin", "gap_start", "n_minutes")
    found = sorted((r.coin, int(r.gap_start.timestamp()), r.n_minutes) for r in runs.collect())
    assert found == [("AA", int(_at(1, 0, 1).timestamp()), 58), ("AA", int(_at(1, 1).timestamp()), 4), ("AB", int(_at(2).timestamp()), 1)]
