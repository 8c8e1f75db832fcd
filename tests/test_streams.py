"""Streams stopped half way and started again. All responses and bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quotelake.schemas import QUOTE_RESPONSES
from quotelake.sources import lake
from quotelake.sources.workspace import new_run_folder, run_database, session_conf
from quotelake.streaming import ingest, rollup

NOON = dt.datetime(2026, 11, 2, 12, tzinfo=dt.timezone.utc)


def rows_of(spark, schema, rows):
    """A frame of ``schema`` from dictionaries; what they lack is null."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def response(number: int, body: str | None) -> dict:
    at = NOON + dt.timedelta(minutes=number)
    return {"response_id": number, "slot": at, "coin": "AAA", "currency": "EUR", "fetched_at": at, "body": body}


def answer(number: int) -> str:
    bar = {"time": int(NOON.timestamp()) + 60 * number, "high": 2.0, "low": 1.0, "open": 1.5}
    return json.dumps({"Response": "Success", "Data": {"Data": [bar]}})


def test_batch_repeated_after_a_stop_adds_nothing(spark, monkeypatch):
    base, database = new_run_folder(spark, "test_ingest"), run_database(spark, "test_ingest")
    tables = (f"{database}.lake", f"{database}.quarantine", f"{base}/checkpoint")
    source = f"{base}/source"
    rows_of(spark, QUOTE_RESPONSES, [response(0, answer(0)), response(1, None), response(2, answer(2))]).write.parquet(source)

    whole = lake.append_quarantine

    def stopped(*arguments):
        raise RuntimeError("stopped between the two writes")

    monkeypatch.setattr(lake, "append_quarantine", stopped)
    with pytest.raises(Exception, match="stopped between"):
        ingest.start_ingest(ingest.read_responses(spark, source), *tables).awaitTermination()
    assert spark.table(tables[0]).count() == 2 and spark.table(tables[1]).count() == 0

    monkeypatch.setattr(lake, "append_quarantine", whole)
    for _ in range(2):
        ingest.start_ingest(ingest.read_responses(spark, source), *tables).awaitTermination()
    assert sorted(r["response_id"] for r in spark.table(tables[0]).collect()) == [0, 2]
    assert [(r["response_id"], r["reason"]) for r in spark.table(tables[1]).collect()] == [(1, "fetch_failed")]


def test_watermarks_deal_out_rows_once(spark):
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    # Seconds of arrival and of the bar, made up for the test.
    rows = [(0, 50), (0, 10), (1, 40), (59, 90), (60, 20), (200, 95), (200, 99), (201, 0)]
    bars = spark.createDataFrame([tuple(start + dt.timedelta(seconds=s) for s in r) for r in rows], "fetched_at timestamp, time timestamp")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        marked = rollup.arrival_watermarks(bars, 0)
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
        found = marked.selectExpr("unix_micros(fetched_at) a", "unix_micros(time) t", "unix_micros(watermark) w").collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["w"] == max((r["t"] for r in found if r["a"] < row["a"]), default=None)
