"""Time keys of bars, folders and runs, as Column expressions.

All functions work on the UTC instant stored in a ``TIMESTAMP`` and never
depend on the session time zone: they use integer arithmetic on
``unix_micros`` or build timestamps with an explicit ``'UTC'`` zone, so they
stay inside whole-stage codegen and give the same keys on every cluster.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_RUN_TIME = r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})"
#: The one accepted run-time text form: ``YYYY-MM-DD HH:MM`` in ASCII digits, with nothing after it.
RUN_TIME_PATTERN = rf"^{_RUN_TIME}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(c: Column | str, unit: int) -> Column:
    micros = F.unix_micros(_col(c))
    return micros - F.pmod(micros, F.lit(unit))


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Unix seconds (``BIGINT``) to the UTC instant; null stays null."""
    return F.timestamp_seconds(_col(epoch))


def hour_floor(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def minute_floor(ts: Column | str) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_MINUTE))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC, the key of the date partitions."""
    days = (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast(
        "int"
    )


def date_start(day: Column | str) -> Column:
    """The UTC instant at which a ``DATE`` begins."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86_400))


def folder_hour_start(dt: Column | str, hr: Column | str) -> Column:
    """The UTC instant at which a ``(dt, hr)`` filing folder begins."""
    return F.timestamp_seconds(
        F.unix_date(_col(dt)).cast("long") * F.lit(86_400) + _col(hr).cast("long") * F.lit(3_600)
    )


def slot_keys(slot: Column | str) -> dict[str, Column]:
    """Folder keys of a run slot: ``YYYY-MM-DD``, ``HH`` and ``YYYY-MM-DD-HH-mm``."""
    day = utc_date(slot).cast("string")
    hour = F.lpad(utc_hour(slot).cast("string"), 2, "0")
    minute_of_hour = F.pmod(F.unix_micros(_col(slot)), F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)
    minute = F.lpad(minute_of_hour.cast("int").cast("string"), 2, "0")
    return {"date_folder": day, "hour_folder": hour, "minute_stamp": F.concat_ws("-", day, hour, minute)}


def parse_run_time(text: Column | str) -> Column:
    """Parse run-time text of the exact form ``YYYY-MM-DD HH:MM`` as a UTC instant.

    Anything else - other separators, seconds, surrounding blanks, non-ASCII
    digits, impossible dates such as November 31 - gives null.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, RUN_TIME_PATTERN, i).cast("int")

    built = F.try_make_timestamp(
        part(1), part(2), part(3), part(4), part(5), F.lit(0).cast("decimal(8,6)"), F.lit("UTC")
    )
    return F.when(t.rlike(RUN_TIME_PATTERN), built)


def previous_hour(run_at: Column | str) -> Column:
    """The hour a scheduled hourly run processes: its own hour minus one hour."""
    return F.timestamp_micros(_floor_micros(run_at, MICROS_PER_HOUR) - F.lit(MICROS_PER_HOUR))


def parse_run_time_text(text: str | None) -> _dt.datetime | None:
    """Python twin of :func:`parse_run_time` for a single parameter: UTC datetime or None."""
    if text is None or re.fullmatch(_RUN_TIME, text, flags=re.ASCII) is None:
        return None
    try:
        return _dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=_dt.timezone.utc)
    except ValueError:
        return None


def previous_hour_of(run_at: _dt.datetime) -> _dt.datetime:
    """Python twin of :func:`previous_hour` for a single UTC datetime."""
    return run_at.replace(minute=0, second=0, microsecond=0) - _dt.timedelta(hours=1)
