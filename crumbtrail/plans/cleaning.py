"""Validate a batch of readings, derive time and speed, and split the result.

:func:`judge` is the one lazy plan behind every cleaning job: it adds event
time and speed while every reading of the batch is present, evaluates all ten
rules on the whole batch, and collects the violations.  Only afterwards do
:func:`kept` and :func:`rejected` split the rows; nothing is recomputed, so a
rejected reading still shaped its neighbours' speeds.

Batches are given by column names (an archive day, a stream batch number),
so one batch is cleaned on its own and many batches run in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbtrail.operators import rules
from crumbtrail.operators.rules import (
    DEFAULT_LIMITS,
    RULE_CODES,
    Limits,
    flag_shared_keys,
    flag_shared_keys_in_place,
    rule_columns,
    violations,
)
from crumbtrail.operators.trips import derive_kinematics, with_event_time

# The five loaded columns, in load order.
BREADCRUMB_COLUMNS = ("tstamp", "latitude", "longitude", "speed", "trip_id")


def judge(readings: DataFrame, batch: Sequence[str], order: Sequence[str],
          limits: Limits = DEFAULT_LIMITS, small_batches: bool = False) -> DataFrame:
    """Readings with kinematics, one flag column per rule (``v1``..``v10``) and ``violations``.

    With ``small_batches``, each of which must fit one task, the readings are
    shuffled once, by batch, and every rule works on them where they lie.
    """
    if small_batches:
        flagged = flag_shared_keys_in_place(readings.repartition(*batch), batch)
    else:
        flagged = flag_shared_keys(readings, batch)
    derived = derive_kinematics(flagged, batch, order)
    flags = rule_columns(limits)
    return derived.select(
        "*",
        *[flags[code].alias(code.lower()) for code in RULE_CODES],
        violations(flags).alias("violations"),
    )


def kept(judged: DataFrame) -> DataFrame:
    """Readings no rule flags."""
    return judged.filter(F.size("violations") == 0)


def rejected(judged: DataFrame) -> DataFrame:
    """Readings at least one rule flags (the quarantine)."""
    return judged.filter(F.size("violations") > 0)


def positioned(readings: DataFrame) -> DataFrame:
    """Readings with a time, a vehicle, a trip and a plausible position, whatever the other rules say."""
    flagged = (
        rules.required_missing() | rules.latitude_outside() | rules.longitude_outside()
        | rules.satellites_outside() | rules.act_time_late()
    )
    return with_event_time(readings).filter(~flagged & F.col("tstamp").isNotNull())
