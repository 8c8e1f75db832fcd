"""Shaping logged quote-service answers into minute bars.

Everything here is a narrow transformation of the response table (parse,
gate, pick an array element, explode), except the snapshot checks, which
aggregate per slot. No operator runs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import payload
from quotelake.functions.timekeys import epoch_to_timestamp, utc_date, utc_hour
from quotelake.operators.listing import listed_at

BAR_COLUMNS = ["time", "high", "low", "open"]
LANDED_COLUMNS = ["time", "high", "low", "open", "coin", "currency", "slot", "fetched_at", "dt", "hr"]


def response_gate(responses: DataFrame, strict: bool = False) -> DataFrame:
    """One row per response: ``response_id``, ``accepted`` and the rejection ``reason``.

    Reasons, first that applies: ``fetch_failed`` (no body), ``malformed`` (not
    one JSON object), ``bad_status`` (``Response`` not exactly ``Success``),
    ``no_bars`` (empty or absent bar array). With ``strict=True`` the query
    fails at run time on the first rejected response instead.
    """
    gated = payload.gate(responses)
    out = gated.select("response_id", "accepted", "reason")
    if strict:
        message = F.concat(
            F.lit("rejected quote response "),
            F.col("response_id").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
        out = out.withColumn(
            "accepted", F.when(F.col("accepted"), F.lit(True)).otherwise(F.raise_error(message))
        )
    return out


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed responses into (accepted, rejected) frames of the gated rows."""
    gated = payload.gate(responses)
    return gated.where(F.col("accepted")), gated.where(~F.col("accepted"))


def payload_summary(responses: DataFrame) -> DataFrame:
    """Per response: whether the body parsed, its status text and bar count."""
    parsed = payload.with_payload(responses)
    return parsed.select(
        "response_id",
        "parsed",
        payload.status().alias("status"),
        F.size(payload.bars()).cast("int").alias("n_bars"),
    )


def _bar_fields(element: str = "bar") -> list:
    return [
        epoch_to_timestamp(F.col(f"{element}.time")).alias("time"),
        F.col(f"{element}.high").alias("high"),
        F.col(f"{element}.low").alias("low"),
        F.col(f"{element}.open").alias("open"),
    ]


def explode_bars(gated: DataFrame, keep: list[str], bars: Column | None = None) -> DataFrame:
    """One row per bar-array element with its 1-based ``position`` and ``keep`` columns.

    ``bars`` is the array column; by default the bar array of the parsed body.
    """
    arr = payload.bars() if bars is None else bars
    exploded = gated.select(*keep, F.posexplode(arr).alias("pos", "bar"))
    return exploded.select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), *_bar_fields()
    )


def bar_project(responses: DataFrame) -> DataFrame:
    """Every bar of every accepted response: id, position, time, high, low, open."""
    accepted, _ = split_responses(responses)
    return explode_bars(accepted, ["response_id"]).select(
        "response_id", "position", *BAR_COLUMNS
    )


def pair_tag(responses: DataFrame) -> DataFrame:
    """Projected bars tagged with the requested pair, ``time`` first."""
    accepted, _ = split_responses(responses)
    bars = explode_bars(accepted, ["response_id", "coin", "currency"])
    return bars.select(*BAR_COLUMNS, "coin", "currency", "response_id", "position")


def latest_bar(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """The last bar of each accepted response by array position, not by time."""
    accepted, _ = split_responses(responses)
    last = accepted.select(*keep, F.try_element_at(payload.bars(), F.lit(-1)).alias("bar"))
    return last.select(*keep, *_bar_fields())


def bar_epochs(responses: DataFrame) -> DataFrame:
    """Unix-seconds times of every bar in every parsed body, with their timestamps."""
    parsed = payload.with_payload(responses)
    exploded = parsed.select("response_id", F.posexplode(payload.bars()).alias("pos", "bar"))
    return exploded.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("bar.time").alias("epoch"),
        epoch_to_timestamp(F.col("bar.time")).alias("time"),
    )


def with_folder_keys(bars: DataFrame) -> DataFrame:
    """Add ``dt`` and ``hr``, the UTC date and hour of the bar's own time."""
    return bars.withColumn("dt", utc_date("time")).withColumn("hr", utc_hour("time"))


def land_latest(gated_accepted: DataFrame, bars: Column | None = None) -> DataFrame:
    """Lake rows from accepted responses: the last bar, tagged with the request."""
    keep = ["response_id", "coin", "currency", "slot", "fetched_at"]
    arr = payload.bars() if bars is None else bars
    last = gated_accepted.select(*keep, F.try_element_at(arr, F.lit(-1)).alias("bar"))
    rows = last.select(*_bar_fields(), *keep)
    return with_folder_keys(rows)


def land_all(gated_accepted: DataFrame, bars: Column | None = None) -> DataFrame:
    """Lake rows from accepted responses: every bar of the array (backfill answers)."""
    keep = ["response_id", "coin", "currency", "slot", "fetched_at"]
    rows = explode_bars(gated_accepted, keep, bars).drop("position")
    return with_folder_keys(rows)


def quarantine_rows(gated_rejected: DataFrame) -> DataFrame:
    """The quarantine record of rejected responses, with their reason."""
    return gated_rejected.select("response_id", "slot", "coin", "currency", "fetched_at", "reason")


def slot_completeness(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per distinct response slot: listed pairs and how many have an accepted response.

    Columns ``slot``, ``n_pairs`` (listings in force) and ``n_ok``. A slot with
    no listing in force has no row.
    """
    gated = payload.gate(responses.select("slot", "coin", "currency", "body"))
    ok = (
        gated.where(F.col("accepted"))
        .select("slot", "coin", "currency")
        .distinct()
        .withColumn("_ok", F.lit(1))
    )
    slots = responses.select("slot").distinct()
    listed = listed_at(slots, pairs, "slot").select("slot", "coin", "currency")
    matched = listed.join(ok, on=["slot", "coin", "currency"], how="left")
    return matched.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count("_ok").alias("n_ok")
    )


def snapshot_complete(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Slots at which every pair in force got an accepted response: slot, n_pairs."""
    counts = slot_completeness(responses, pairs)
    return counts.where(F.col("n_pairs") == F.col("n_ok")).select("slot", "n_pairs")


def snapshot_union(frames: list[DataFrame]) -> DataFrame:
    """Stack bar frames by column name, keeping every row (``UNION ALL``)."""
    if not frames:
        raise ValueError("snapshot_union needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
