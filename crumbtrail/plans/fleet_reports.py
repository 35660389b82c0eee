"""Reports on trips, vehicles, deliveries and streets, from readings and loaded rows.

Each report is one grouped aggregate, so tasks combine their rows before the
shuffle and a vehicle or street with a large share of them stays small there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbtrail.functions.clock import event_timestamp, local_wall_clock, parse_opd_date, seconds_between
from crumbtrail.operators.rules import RULE_CODES
from crumbtrail.operators.sequence import timed_batches
from crumbtrail.plans.archive_jobs import judged_of
from crumbtrail.plans.cleaning import BREADCRUMB_COLUMNS, kept
from crumbtrail.plans.map_jobs import map_cell
from crumbtrail.plans.message_jobs import deliveries_of, indexed_readings
from crumbtrail.sources.tables import read_table

# Reference SQL (DuckDB) for the speed grid: speeds by map cell and hour, repeated rows once.
SPEED_GRID_SQL = """
WITH moves AS (
  SELECT DISTINCT tstamp, latitude, longitude, speed, trip_id
  FROM breadcrumb
  WHERE speed >= 0 AND isfinite(speed) AND isfinite(latitude) AND isfinite(longitude)
)
SELECT CAST(floor(round(latitude * 1e6) / 1000) AS INTEGER) AS lat_cell,
       CAST(floor(round(longitude * 1e6) / 1000) AS INTEGER) AS lon_cell,
       CAST(hour(tstamp) AS INTEGER) AS hour,
       count(*) AS readings,
       count(DISTINCT trip_id) AS trips,
       avg(speed) AS mean_speed,
       median(speed) AS median_speed
FROM moves
GROUP BY ALL
"""


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept, distance, duration, mean and top speed of every loaded trip and service day.

    A trip that spans archive days gives one row.  Negative speeds (an
    odometer that went back) count for neither speed.
    """
    forward = F.when(F.col("speed") >= 0, F.col("speed"))
    return (
        kept(judged_of(spark, tables_dir))
        .groupBy("vehicle_id", "trip_id", F.to_date("opd").alias("service_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.max("meters") - F.min("meters")).alias("distance_m"),
            seconds_between(F.min("tstamp"), F.max("tstamp")).alias("duration_s"),
            F.avg(forward).alias("mean_speed"),
            F.max(forward).alias("top_speed"),
        )
    )


def vehicle_day_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings received per vehicle and service day, and the share that each rule rejects.

    Readings without a vehicle or a readable day are counted under null.
    """
    received = F.count(F.lit(1))
    shares = [
        (F.count_if(F.array_contains("violations", code)) / received).alias(code.lower()) for code in RULE_CODES
    ]
    return (
        judged_of(spark, tables_dir)
        .groupBy("vehicle_id", F.to_date("opd").alias("service_day"))
        .agg(
            received.alias("received"),
            (F.count_if(F.size("violations") > 0) / received).alias("rejected"),
            *shares,
        )
    )


#: Twice the gain in log-likelihood from which on a change of share is no chance: one in a thousand without a change.
SHIFT_SCORE = 10.83
_SAME_SCORE = 1e-6


def _log_likelihood(readings: Column, rejected: Column) -> Column:
    """Log-likelihood of ``rejected`` out of ``readings`` at their own share."""
    def part(count: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / readings)).otherwise(0.0)

    return part(rejected) + part(readings - rejected)


def day_shifts(days: DataFrame) -> DataFrame:
    """The day from which each vehicle's share of rejected readings changed most.

    ``days`` has ``vehicle_id, service_day, readings`` and ``rejected``.  A
    vehicle's days are split before each day but its first; the split that
    explains the counts best wins, the earliest of equal ones.  Vehicles with a
    single day give no row.
    """
    vehicle = Window.partitionBy("vehicle_id")
    before = vehicle.orderBy("service_day").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "vehicle_id", "service_day",
        F.sum("readings").over(before).alias("n1"), F.sum("rejected").over(before).alias("r1"),
        F.sum("readings").over(vehicle).alias("n"), F.sum("rejected").over(vehicle).alias("r"),
    ).filter("n1 is not null")
    n1, r1, n, r = (F.col(name) for name in ("n1", "r1", "n", "r"))
    score = 2 * (_log_likelihood(n1, r1) + _log_likelihood(n - n1, r - r1) - _log_likelihood(n, r))
    scored = split.withColumn("score", score).withColumn("best", F.max("score").over(vehicle))
    first = F.min(F.struct("service_day", (r1 / n1).alias("before"), ((r - r1) / (n - n1)).alias("after"))).alias("s")
    return scored.filter(F.col("score") >= F.col("best") - _SAME_SCORE).groupBy("vehicle_id").agg(
        first, (F.max("best") >= SHIFT_SCORE).alias("shifted")
    ).select(
        "vehicle_id", F.col("s.service_day").alias("shift_day"), F.col("s.before").alias("share_before"),
        F.col("s.after").alias("share_after"), "shifted",
    )


def quality_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date the fault or repair of each vehicle by the change in its share of rejected readings."""
    days = (
        judged_of(spark, tables_dir)
        .groupBy("vehicle_id", F.to_date("opd").alias("service_day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.size("violations") > 0).alias("rejected"))
    )
    return day_shifts(days.dropna(subset=["vehicle_id", "service_day"]))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of earlier service days in each delivery batch, and how late they came.

    Days and delays are those of the Los Angeles wall clock.
    """
    opd = parse_opd_date(F.col("opd_date"))
    arrived = local_wall_clock(F.col("delivered_at"))
    batched = timed_batches(indexed_readings(deliveries_of(spark, tables_dir)), "delivered_at")
    days = batched.select(
        "batch_no",
        F.to_date(arrived).alias("batch_day"),
        F.to_date(opd).alias("service_day"),
        seconds_between(event_timestamp(opd, F.col("act_time")), arrived).alias("_delay"),
    )
    return (
        days.filter(F.col("service_day") < F.col("batch_day"))
        .groupBy("batch_no", "batch_day", "service_day")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("_delay").alias("longest_delay_s"))
        .select(
            "batch_no", "batch_day", "service_day", F.date_diff("batch_day", "service_day").alias("days_late"),
            "readings", "longest_delay_s",
        )
    )


def street_moves(fact: DataFrame) -> DataFrame:
    """Rows of the fact table with a place and a finite speed from 0 up, each once however often it was loaded."""
    def finite(name: str):
        return ~F.isnan(name) & (F.abs(name) < float("inf"))

    rows = fact.select(*BREADCRUMB_COLUMNS)
    return rows.filter((F.col("speed") >= 0) & finite("speed") & finite("latitude") & finite("longitude")).distinct()


def speed_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical speed per map cell of a thousandth of a degree and hour of day.

    Rows that a replayed load repeated count once; rows with a negative,
    infinite or missing speed or place are left out.  The median keeps a count
    per distinct speed of a cell, of which there are few: speeds are metres
    over seconds below the speed limit.
    """
    moves = street_moves(read_table(spark, tables_dir, "breadcrumb"))
    return moves.groupBy(
        map_cell(F.col("latitude")).alias("lat_cell"), map_cell(F.col("longitude")).alias("lon_cell"), F.hour("tstamp").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("trip_id").alias("trips"),
        F.avg("speed").alias("mean_speed"),
        F.median("speed").alias("median_speed"),
    )
