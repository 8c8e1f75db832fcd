"""Default parameters of the parameterised jobs, derived from the tables themselves.

Each helper runs one small aggregate and brings back a single scalar row, so a
job given no explicit folder, hour or day still works on whatever span the
tables cover.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timekeys import hour_floor, utc_date


def busiest_folder(lake: DataFrame) -> tuple[_dt.date, int]:
    """The filing folder ``(dt, hr)`` holding the most rows; ties go to the earliest."""
    row = (
        lake.groupBy("dt", "hr")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "dt", "hr")
        .select("dt", "hr")
        .first()
    )
    if row is None:
        raise ValueError("the lake is empty")
    return row["dt"], int(row["hr"])


def busiest_hour(lake: DataFrame) -> _dt.datetime:
    """Start of the UTC bar hour holding the most rows (as a UTC-aware datetime)."""
    row = (
        lake.groupBy(hour_floor("time").alias("h"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "h")
        .select(F.unix_seconds("h").alias("s"))
        .first()
    )
    if row is None:
        raise ValueError("the lake is empty")
    return _dt.datetime.fromtimestamp(row["s"], tz=_dt.timezone.utc)


def busiest_day(lake: DataFrame) -> _dt.date:
    """The UTC date of bar time holding the most rows; ties go to the earliest."""
    row = (
        lake.groupBy(utc_date("time").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "d")
        .first()
    )
    if row is None:
        raise ValueError("the lake is empty")
    return row["d"]


def day_after_last_bar(lake: DataFrame) -> _dt.date:
    """The UTC date following the lake's last bar: the day a retention run happens."""
    row = lake.agg(F.max(utc_date("time")).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the lake is empty")
    return row["d"] + _dt.timedelta(days=1)


def run_time_text(target_hour: _dt.datetime, minute: int) -> str:
    """Run-time text of the scheduled run that processes ``target_hour``.

    Hourly jobs process the hour before their own, so the run falls at
    ``minute`` past the hour after the target.
    """
    run = target_hour.astimezone(_dt.timezone.utc) + _dt.timedelta(hours=1, minutes=minute)
    return run.strftime("%Y-%m-%d %H:%M")
