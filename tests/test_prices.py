"""Hand-computed candles, price changes, stale pairs and hourly runs on lasting tables."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.operators import prices
from quotelake.plans import tables

BAR = (
    "coin string, currency string, time timestamp, fetched_at timestamp, high double, low double, open double, "
    "slot timestamp"
)


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def bar(time, fetched_at, high=3.0, low=1.0, open_=2.0, coin="BTC"):
    return (coin, "USD", time, fetched_at, high, low, open_, fetched_at)


def test_candles_leave_out_bad_bars_and_take_the_last_version(spark):
    lake = spark.createDataFrame(
        [
            bar(at(1, 0), at(1, 1), high=None),
            bar(at(1, 1), at(1, 2), open_=5.0, high=9.0),
            bar(at(1, 1), at(1, 3), open_=2.5, high=4.0),
            bar(at(1, 31), at(1, 32), low=0.5),
        ],
        BAR,
    )
    [hour] = prices.price_candles(lake).collect()
    assert (hour["open"], hour["high"], hour["low"], hour["n_bars"]) == (2.5, 4.0, 0.5, 2)
    assert prices.price_candles(lake, 30).count() == 2
    with pytest.raises(ValueError):
        prices.price_candles(lake, 7)


def test_price_change_takes_no_neighbouring_hour(spark):
    rows = [(at(1), "BTC", "USD", 10.0), (at(1), "BTC", "USD", 30.0), (at(1, day=2), "BTC", "USD", 25.0), (at(2, day=2), "BTC", "USD", 9.0)]
    hourly = spark.createDataFrame(rows, "time timestamp, coin string, currency string, avg_open_price double")
    found = {r["price"]: (r["earlier_price"], r["change_pct"]) for r in prices.price_changes(hourly).collect()}
    assert found == {20.0: (None, None), 25.0: (20.0, 25.0), 9.0: (None, None)}


def test_a_bar_that_arrives_later_hides_no_alert(spark):
    pairs = spark.createDataFrame(
        [("BTC", "USD", at(0), None), ("ETH", "USD", at(0), at(2))],
        "coin string, currency string, added_at timestamp, removed_at timestamp",
    )
    lake = spark.createDataFrame([bar(at(0, 30), at(0, 31)), bar(at(1, 0), at(1, 5)), bar(at(2, 0), at(2, 0))], BAR)
    by_hour = {(r["coin"], r["as_of"].timestamp()): r["minutes_old"] for r in prices.stale_pairs(pairs, lake).collect()}
    assert by_hour == {("BTC", at(1).timestamp()): 30, ("ETH", at(1).timestamp()): None}
    chosen = prices.stale_pairs(pairs, lake, [at(1, 30), at(1)], minutes=29).collect()
    assert {(r["coin"], r["minutes_old"]) for r in chosen} == {("BTC", 30), ("ETH", None)} and len(chosen) == 4
