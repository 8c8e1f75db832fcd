"""Tables kept up to date as the lake grows: current bars, their changes, and sums per hour.

Loads may hold one hour folder or many and may be repeated. Each rewrites only the
days of the bars it brings.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.timekeys import date_start, hour_floor, utc_date
from quotelake.operators.versions import KEY, PRICES
from quotelake.sources.lake import insert_rows
from quotelake.sources.workspace import kept

CURRENT_DDL = (
    "coin STRING, currency STRING, time TIMESTAMP, fetched_at TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE, "
    "slot TIMESTAMP, day DATE"
)
CURRENT_COLUMNS = [*KEY, "fetched_at", *PRICES, "slot", "day"]

CHANGES_DDL = (
    "hr INT, change STRING, time TIMESTAMP, coin STRING, currency STRING, high DOUBLE, low DOUBLE, open DOUBLE, "
    "fetched_at TIMESTAMP, dt DATE"
)
CHANGES_COLUMNS = ["hr", "change", "time", "coin", "currency", *PRICES, "fetched_at", "dt"]

#: Sums and counts of prices, from which the means of longer periods follow.
SUMS = [f"{kind}_{p}" for p in PRICES for kind in ("sum", "n")]
HOURS_DDL = (
    "start TIMESTAMP, coin STRING, currency STRING, n_bars BIGINT, "
    + ", ".join(f"{c} {'DOUBLE' if c.startswith('sum') else 'BIGINT'}" for c in SUMS)
    + ", day DATE"
)
HOURS_KEY = ["start", "coin", "currency"]
HOURS_COLUMNS = [*HOURS_KEY, "n_bars", *SUMS, "day"]


@dataclasses.dataclass(frozen=True)
class KeptTables:
    """Names of the tables of current bars, of their changes and of hourly sums."""

    current: str
    changes: str
    hours: str

    @classmethod
    def of(cls, database: str) -> KeptTables:
        return cls(*(f"{database}.{name}" for name in ("current_bars", "bar_changes", "hour_sums")))

    def create(self, spark: SparkSession) -> None:
        """Create the tables that do not exist yet."""
        for table, ddl, by in ((self.current, CURRENT_DDL, "day"), (self.changes, CHANGES_DDL, "dt"), (self.hours, HOURS_DDL, "day")):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet PARTITIONED BY ({by})")


def follow_folders(current: DataFrame, rows: DataFrame) -> DataFrame:
    """The current version of each bar key after every folder that holds it, folders taken in order.

    ``rows`` are lake rows with their folder (``dt``, ``hr``). The version after a
    folder is the greatest so far, so an older one that arrives late changes nothing.
    ``change`` tells what the folder does to the current bars, null for nothing;
    ``last`` marks the row of a key that holds its version after all folders.
    Keys of ``current`` have a row without a folder.
    """
    version = F.struct("fetched_at", *PRICES, "slot").alias("_v")
    no_folder = [F.lit(None).cast("date").alias("dt"), F.lit(None).cast("int").alias("hr")]
    both = current.select(*KEY, *no_folder, version).unionByName(rows.select(*KEY, "dt", "hr", version))
    # Dealt out once, by ranges of hours and pairs: all that follows stays within a task, writing included.
    hour = ["start", "coin", "currency"]
    dealt = both.withColumn("start", hour_floor("time")).repartitionByRange(*hour)
    versions = dealt.groupBy(*hour, "time", "dt", "hr").agg(F.max("_v").alias("_v"))
    key = Window.partitionBy(*hour, "time")
    order = key.orderBy(F.col("dt").asc_nulls_first(), "hr")
    seen = versions.select(
        "*",
        F.max("_v").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max("_v").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_after"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
    )
    same = F.lit(True)
    for price in PRICES:
        same = same & F.col(f"_before.{price}").eqNullSafe(F.col(f"_after.{price}"))
    change = F.when(F.col("dt").isNull(), None).when(F.col("_before").isNull(), "insert").when(~same, "update")
    after = [F.col(f"_after.{c}").alias(c) for c in ("fetched_at", *PRICES, "slot")]
    return seen.select("dt", "hr", change.alias("change"), "last", *KEY, *after)


def hour_sums(bars: DataFrame) -> DataFrame:
    """Bars per hour and pair, with the sum and number of each price that is not null."""
    parts = [f(F.col(p)).alias(f"{kind}_{p}") for p in PRICES for kind, f in (("sum", F.sum), ("n", F.count))]
    sums = bars.groupBy(hour_floor("time").alias("start"), "coin", "currency").agg(F.count(F.lit(1)).alias("n_bars"), *parts)
    return sums.withColumn("day", utc_date("start")).select(*HOURS_COLUMNS)


def _of_days(stored: DataFrame, column: str, days: list[dt.date]) -> DataFrame:
    # Given as values, the days spare the reader all other folders. Rows without a day are always read.
    return stored.where(F.col(column).isin(days) | F.col(column).isNull())


def load_folders(spark: SparkSession, rows: DataFrame, tables: KeptTables) -> None:
    """Take in the lake rows of one or more hour folders.

    Changes are written first and the hours last. A load that stopped half way can
    be run again: changes already reported are left out.
    """
    tables.create(spark)
    hours = rows.select(utc_date("time").alias("day"), hour_floor("time").alias("start"), "coin", "currency", "dt").distinct()
    with kept(hours) as touched:
        found = touched.agg(F.collect_set("day").alias("days"), F.collect_set("dt").alias("dates")).first()
        stored = _of_days(spark.table(tables.current), "day", found["days"])
        with kept(follow_folders(stored, rows)) as followed:
            reported = _of_days(spark.table(tables.changes), "dt", found["dates"]).select("dt", "hr", *KEY)
            fresh = followed.where("change IS NOT NULL")
            # Most loads bring new dates only; then no bar has to move to be compared.
            if not reported.isEmpty():
                fresh = fresh.join(reported, ["dt", "hr", *KEY], "left_anti")
            insert_rows(spark, fresh, tables.changes, CHANGES_COLUMNS, ["dt"], ["hr", "coin", "currency", "time"], dealt=True)

            merged = followed.where("last").withColumn("day", utc_date("time"))
            insert_rows(spark, merged, tables.current, CURRENT_COLUMNS, ["day"], ["coin", "currency", "time"], replace=True, dealt=True)

        # Only hours with new rows are replaced; the others of their days are copied.
        changed = touched.select("day", *HOURS_KEY).distinct()
        summed = hour_sums(_of_days(spark.table(tables.current), "day", found["days"])).join(changed, ["day", *HOURS_KEY], "left_semi")
        unchanged = _of_days(spark.table(tables.hours), "day", found["days"]).join(changed, ["day", *HOURS_KEY], "left_anti")
        insert_rows(spark, summed.unionByName(unchanged), tables.hours, HOURS_COLUMNS, ["day"], ["coin", "currency", "start"], replace=True)


def period_means(hours: DataFrame) -> DataFrame:
    """Mean prices per hour, day and month from hourly sums; every bar weighs the same."""
    def period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("start"))

    periods = F.array(
        period("hour", F.col("start")), period("day", date_start("day")), period("month", date_start(F.trunc("day", "month")))
    )
    rows = hours.select("coin", "currency", "n_bars", *SUMS, F.explode(periods).alias("_p"))
    means = [F.try_divide(F.sum(f"sum_{p}"), F.sum(f"n_{p}")).alias(f"avg_{p}_price") for p in PRICES]
    return rows.groupBy("_p.period", "_p.start", "coin", "currency").agg(F.sum("n_bars").alias("n_bars"), *means)
