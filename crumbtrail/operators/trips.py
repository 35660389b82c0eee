"""Per-trip kinematics: event time, trip order, previous reading, speed.

A trip is the readings of one batch that share a non-null ``vehicle_id`` and
``trip_id``.  Trip order sorts by event time (nulls last) and breaks ties by
arrival order.  Everything is computed before any rule drops a row, so a
rejected reading still serves as its neighbour's predecessor.

Plan shape: one exchange on ``(batch..., vehicle_id, trip_id)`` and one sort,
shared by every window below.  Readings with a null vehicle or trip id take no
part in any trip; they are spread over their own one-row window partitions
rather than hashed together onto a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbtrail.functions.clock import event_timestamp, parse_opd_date, seconds_between

# Columns added by :func:`derive_kinematics`, in order.
KINEMATIC_COLUMNS = (
    "opd",
    "tstamp",
    "trip_pos",
    "prev_tstamp",
    "prev_meters",
    "delta_meters",
    "delta_seconds",
    "raw_speed",
    "speed",
    "non_increasing",
)

_INF = float("inf")


def raw_speed(delta_meters: Column, delta_seconds: Column) -> Column:
    """Metres over seconds with float rules for zero time.

    ``x/0`` is signed infinity, ``0/0`` is null, and a null operand gives null.
    """
    zero = delta_seconds == 0
    speed = (
        F.when(~zero, F.try_divide(delta_meters, delta_seconds))
        .when(zero & (delta_meters > 0), F.lit(_INF))
        .when(zero & (delta_meters < 0), F.lit(-_INF))
    )
    return F.when(~F.isnan(speed), speed)


def trip_window(batch: Sequence[str], order: Sequence[str]):
    """Window over one trip of one batch, in trip order.

    ``_alone`` is null inside trips.  It has to be a column: an expression in
    the window's key would be computed anew for every window, and each would
    then shuffle the rows again.
    """
    return Window.partitionBy(*batch, "vehicle_id", "trip_id", "_alone").orderBy(
        F.col("tstamp").asc_nulls_last(), *[F.col(c).asc() for c in order]
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add the parsed operating day (``opd``) and the event time (``tstamp``)."""
    return readings.withColumn("opd", parse_opd_date(F.col("opd_date"))).withColumn(
        "tstamp", event_timestamp(F.col("opd"), F.col("act_time"))
    )


def derive_kinematics(readings: DataFrame, batch: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add event time, trip position, lag, deltas, raw and backfilled speed.

    ``readings`` needs ``vehicle_id, trip_id, opd_date, act_time, meters`` plus
    the ``batch`` and ``order`` columns.  ``non_increasing`` is true when the
    reading's time does not advance past its predecessor's in trip order.
    Readings outside any trip get nulls (and ``non_increasing`` false).
    """
    timed = with_event_time(readings)
    has_trip = F.col("vehicle_id").isNotNull() & F.col("trip_id").isNotNull()
    # Readings outside trips get a window partition of their own, instead of sharing the null key on one task.
    timed = timed.withColumn("_alone", F.when(~has_trip, F.struct(*order)))
    w = trip_window(batch, order)

    df = timed.select(
        "*",
        F.when(has_trip, F.row_number().over(w)).alias("trip_pos"),
        F.when(has_trip, F.lag("tstamp").over(w)).alias("prev_tstamp"),
        F.when(has_trip, F.lag("meters").over(w)).alias("prev_meters"),
    )
    df = df.withColumn("delta_meters", F.col("meters") - F.col("prev_meters"))
    df = df.withColumn("delta_seconds", seconds_between(F.col("prev_tstamp"), F.col("tstamp")))
    df = df.withColumn("raw_speed", raw_speed(F.col("delta_meters"), F.col("delta_seconds")))
    df = df.withColumn(
        "speed", F.coalesce(F.col("raw_speed"), F.when(has_trip, F.lead("raw_speed").over(w)))
    )
    df = df.withColumn("non_increasing", F.coalesce(F.col("tstamp") <= F.col("prev_tstamp"), F.lit(False)))
    return df.drop("_alone")
