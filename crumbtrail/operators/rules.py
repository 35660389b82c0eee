"""The ten data-quality rules and their union.

Each rule is a never-null boolean column.  All rules judge the whole batch as
read: none sees another's result, and rows are removed only after every rule
has run (see :mod:`crumbtrail.plans.cleaning`).

Missing values are treated differently per rule, as the feed's checks always
did: a missing latitude, longitude or satellite count violates its range
rule, while a missing odometer, time or speed does not (it only raises the
batch warning of :func:`crumbtrail.plans.reports.rule_report`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Limits:
    """Thresholds of the range rules; bounds are inclusive."""

    latitude_min: float = 45.0
    latitude_max: float = 46.0
    longitude_min: float = -123.0
    longitude_max: float = -122.0
    satellites_min: float = 3.0
    satellites_max: float = 31.0
    act_time_max: float = 86400.0
    speed_max: float = 40.0


DEFAULT_LIMITS = Limits()

# Rule codes in report order, with the name each is known by.
RULES = (
    ("V1", "rule_required"),
    ("V2", "rule_latitude"),
    ("V3", "rule_longitude"),
    ("V4", "rule_meters"),
    ("V5", "rule_satellites"),
    ("V6", "rule_act_time"),
    ("V7", "rule_speed"),
    ("V8", "rule_hdop"),
    ("V9", "rule_unique"),
    ("V10", "rule_monotonic"),
)
RULE_CODES = tuple(code for code, _ in RULES)

# Required reading fields in the order they are reported, with typed columns.
REQUIRED = (
    ("VEHICLE_ID", "vehicle_id"),
    ("EVENT_NO_TRIP", "trip_id"),
    ("ACT_TIME", "act_time"),
    ("OPD_DATE", "opd_date"),
    ("GPS_LATITUDE", "latitude"),
    ("GPS_LONGITUDE", "longitude"),
)


def _outside(value: Column, low: float, high: float) -> Column:
    return ~F.coalesce(value.between(low, high), F.lit(False))


def required_missing() -> Column:
    """V1: a required field is null after coercion."""
    out = F.lit(False)
    for _, col in REQUIRED:
        out = out | F.col(col).isNull()
    return out


def latitude_outside(limits: Limits = DEFAULT_LIMITS) -> Column:
    """V2: latitude missing or outside its band."""
    return _outside(F.col("latitude"), limits.latitude_min, limits.latitude_max)


def longitude_outside(limits: Limits = DEFAULT_LIMITS) -> Column:
    """V3: longitude missing or outside its band."""
    return _outside(F.col("longitude"), limits.longitude_min, limits.longitude_max)


def meters_negative() -> Column:
    """V4: odometer below zero (missing passes)."""
    return F.coalesce(F.col("meters") < 0, F.lit(False))


def satellites_outside(limits: Limits = DEFAULT_LIMITS) -> Column:
    """V5: satellite count missing or implausible."""
    return _outside(F.col("satellites"), limits.satellites_min, limits.satellites_max)


def act_time_late(limits: Limits = DEFAULT_LIMITS) -> Column:
    """V6: seconds after midnight beyond the service day (missing passes)."""
    return F.coalesce(F.col("act_time") > limits.act_time_max, F.lit(False))


def speed_excessive(limits: Limits = DEFAULT_LIMITS) -> Column:
    """V7: backfilled speed above the limit (missing and negative pass)."""
    return F.coalesce(F.col("speed") > limits.speed_max, F.lit(False))


def hdop_without_satellites() -> Column:
    """V8: dilution of precision reported without a satellite count."""
    return F.col("satellites").isNull() & F.col("hdop").isNotNull()


def flag_shared_keys(readings: DataFrame, batch: Sequence[str], flag: str = "shares_key") -> DataFrame:
    """V9: flag every reading whose (vehicle, date text, time) repeats in its batch.

    Nulls match nulls.  The key counts come from a partial aggregation, which
    collapses a hot key map-side, and are attached with a left join that AQE
    can split when one key holds a large share of the rows; only keys seen
    more than once are joined.
    """
    keys = [*batch, "vehicle_id", "opd_date", "act_time"]
    renamed = [f"_dup{i}" for i in range(len(keys))]
    repeated = (
        readings.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_copies")
    )
    cond = [readings[k].eqNullSafe(repeated[r]) for k, r in zip(keys, renamed)]
    joined = readings.join(repeated, cond, "left")
    return joined.withColumn(flag, F.col("_copies").isNotNull()).drop("_copies", *renamed)


def flag_shared_keys_in_place(readings: DataFrame, batch: Sequence[str], flag: str = "shares_key") -> DataFrame:
    """V9 as :func:`flag_shared_keys`, for readings that lie together by batch, in batches that each fit one task."""
    same = Window.partitionBy(*batch, "vehicle_id", "opd_date", "act_time")
    return readings.withColumn(flag, F.count(F.lit(1)).over(same) > 1)


def rule_columns(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Code -> never-null violation flag, for a frame with kinematics and V9/V10 inputs."""
    return {
        "V1": required_missing(),
        "V2": latitude_outside(limits),
        "V3": longitude_outside(limits),
        "V4": meters_negative(),
        "V5": satellites_outside(limits),
        "V6": act_time_late(limits),
        "V7": speed_excessive(limits),
        "V8": hdop_without_satellites(),
        "V9": F.col("shares_key"),
        "V10": F.col("non_increasing"),
    }


def violations(flags: dict[str, Column]) -> Column:
    """Codes of the rules that fire, in rule order; empty when none does."""
    return F.array_compact(F.array(*[F.when(flags[code], F.lit(code)) for code in RULE_CODES]))
