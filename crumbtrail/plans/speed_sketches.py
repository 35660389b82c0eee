"""Typical speeds of any range of days, from small sketches kept per map cell, hour and day.

The exact median of a longer range needs all its rows again.  Here each day is
summarised once: a quantile sketch per map cell and hour.  Sketches merge, so a
range of days is answered from them alone, and a day that is loaded again
replaces only its own sketches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.plans.fleet_reports import street_moves
from crumbtrail.plans.map_jobs import map_cell
from crumbtrail.session import fresh_folder
from crumbtrail.sinks.files import read_partitioned, replace_partitions
from crumbtrail.sources.tables import read_table

#: Size parameter of a sketch.  Up to so many speeds it is exact; beyond, the
#: rank of an answer is off by less than ``RANK_ERROR`` with 99 % certainty.
SKETCH_SIZE = 200
RANK_ERROR = 0.0165
#: The median, and the speed that traffic planning goes by.
SHARES = (0.5, 0.85)

_CELL = ("lat_cell", "lon_cell", "hour")
_SKETCH_SCHEMA = "lat_cell int, lon_cell int, hour int, speeds binary, day date"


def write_speed_sketches(fact: DataFrame, sketches: str) -> None:
    """Sketch the speeds of every day of ``fact`` and replace these days in the folder ``sketches``.

    ``fact`` has the columns of the fact table and must hold its days whole.
    Rows that a replayed load repeated count once; rows without a time, a place
    or a finite speed from 0 up are left out.
    """
    cells = street_moves(fact).filter("tstamp is not null").groupBy(
        map_cell(F.col("latitude")).alias("lat_cell"), map_cell(F.col("longitude")).alias("lon_cell"),
        F.hour("tstamp").alias("hour"), F.to_date("tstamp").alias("day"),
    )
    replace_partitions(cells.agg(F.kll_sketch_agg_double("speed", SKETCH_SIZE).alias("speeds")), sketches, ["day"])


def speeds_between(
    spark: SparkSession, sketches: str, first: date | None = None, last: date | None = None,
    shares: Sequence[float] = SHARES,
) -> DataFrame:
    """Readings and speed quantiles per map cell and hour of day, over the days ``first`` to ``last``.

    ``speeds`` holds one speed for each of ``shares``: that share of the
    readings is as fast or slower.  Only the folders of these days are read.
    """
    days = read_partitioned(spark, sketches, _SKETCH_SCHEMA)
    if first is not None:
        days = days.filter(F.col("day") >= F.lit(first))
    if last is not None:
        days = days.filter(F.col("day") <= F.lit(last))
    merged = days.groupBy(*_CELL).agg(F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("merged"))
    return merged.select(
        *_CELL, F.kll_sketch_get_n_double("merged").alias("readings"),
        F.array(*[F.kll_sketch_get_quantile_double("merged", F.lit(share)) for share in shares]).alias("speeds"),
    )


def speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 85 % speed per map cell and hour over all days of the fact table, from its sketches."""
    sketches = fresh_folder(spark, "speed_sketches")
    write_speed_sketches(read_table(spark, tables_dir, "breadcrumb"), sketches)
    return speeds_between(spark, sketches).select(
        *_CELL, "readings", F.col("speeds")[0].alias("median_speed"), F.col("speeds")[1].alias("speed_85")
    )
