"""JSON message encoding of readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crumbtrail.functions import readings as R

# Message key -> typed column, in the order keys are written.
MESSAGE_KEYS = (
    (R.VEHICLE_ID, "vehicle_id"),
    (R.EVENT_NO_TRIP, "trip_id"),
    (R.OPD_DATE, "opd_date"),
    (R.ACT_TIME, "act_time"),
    (R.METERS, "meters"),
    (R.GPS_LATITUDE, "latitude"),
    (R.GPS_LONGITUDE, "longitude"),
    (R.GPS_SATELLITES, "satellites"),
    (R.GPS_HDOP, "hdop"),
)


def encode_reading() -> Column:
    """One JSON object per typed reading, every key present, nulls written as null."""
    obj = F.struct(*[F.col(col).alias(key) for key, col in MESSAGE_KEYS])
    return F.to_json(obj, {"ignoreNullFields": "false"})
