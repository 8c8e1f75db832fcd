"""Properties: results do not depend on row order, partitioning or how a range is split."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.operators import rollup, versions

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

bar = st.tuples(
    st.integers(min_value=0, max_value=6 * 60 - 1),  # minute offset within six hours
    st.sampled_from(["BTC", "ETH", "btc", "BTC "]),  # made-up symbols, including untidy ones
    st.sampled_from(["EUR", "USD"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=10_000).map(lambda v: v / 100)),
    st.integers(min_value=0, max_value=5),  # fetch delay in seconds
)


def _frame(spark, rows, partitions):
    data = [
        (BASE + dt.timedelta(minutes=m), p, p, p, c, q, BASE + dt.timedelta(minutes=m, seconds=d))
        for m, c, q, p, d in rows
    ]
    df = spark.createDataFrame(
        data, "time timestamp, high double, low double, open double, coin string, currency string, fetched_at timestamp"
    )
    return df.withColumn("slot", F.col("time")).repartition(partitions)


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(bar, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_rollup_ignores_order_and_partitioning(spark, rows, parts):
    a = rollup.hourly_rollup(_frame(spark, rows, 1))
    b = rollup.hourly_rollup(_frame(spark, list(reversed(rows)), parts))
    assert _rows(a) == _rows(b)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(bar, min_size=1, max_size=40))
def test_hour_by_hour_equals_one_backfill(spark, rows):
    df = _frame(spark, rows, 3)
    whole = rollup.hourly_rollup(versions.latest_version(df))
    parts = None
    for h in range(6):
        start, end = BASE + dt.timedelta(hours=h), BASE + dt.timedelta(hours=h + 1)
        piece = rollup.hourly_rollup(versions.latest_version(df.where((F.col("time") >= start) & (F.col("time") < end))))
        parts = piece if parts is None else parts.unionByName(piece)
    assert _rows(whole) == _rows(parts)
