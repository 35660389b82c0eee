"""Strict JSON decoding and numeric coercion of breadcrumb readings.

A reading is one JSON object.  The decoder keeps to built-in Spark
expressions so the whole parse stays inside whole-stage codegen:

* ``from_json`` alone accepts trailing text (``{"a":1}{"b":2}`` parses as
  ``{"a":1}``).  Each text is therefore wrapped as ``[text,{}]`` and parsed as
  an array: a single object gives exactly two elements, the first non-null;
  two objects run together, trailing junk or a truncated object fail, and a
  top-level array, scalar or ``null`` is rejected by the element type.
* Measured fields are read as strings.  Spark hands a JSON number over as its
  numeral and a JSON string as its text, so one numeral pattern applies the
  same rule to both; bare ``NaN``/``Infinity`` come back quoted and fail it.
* ``OPD_DATE`` is read as a variant so a JSON string can be told apart from a
  number or boolean, which count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of a reading, as the feed spells them (case-sensitive).
VEHICLE_ID = "VEHICLE_ID"
EVENT_NO_TRIP = "EVENT_NO_TRIP"
OPD_DATE = "OPD_DATE"
ACT_TIME = "ACT_TIME"
METERS = "METERS"
GPS_LATITUDE = "GPS_LATITUDE"
GPS_LONGITUDE = "GPS_LONGITUDE"
GPS_SATELLITES = "GPS_SATELLITES"
GPS_HDOP = "GPS_HDOP"

# Feed key -> typed column name, for the six measured fields.
NUMERIC_FIELDS = {
    ACT_TIME: "act_time",
    METERS: "meters",
    GPS_LATITUDE: "latitude",
    GPS_LONGITUDE: "longitude",
    GPS_SATELLITES: "satellites",
    GPS_HDOP: "hdop",
}

# Typed reading columns in their documented order.
READING_COLUMNS = (
    "vehicle_id",
    "trip_id",
    "opd_date",
    "act_time",
    "meters",
    "latitude",
    "longitude",
    "satellites",
    "hdop",
)

# Key of the element that is appended to a text to see where it ends.
_END = "_end_of_text"
_WRAPPED_SCHEMA = (
    "array<struct<"
    f"{VEHICLE_ID}:string,{EVENT_NO_TRIP}:string,{OPD_DATE}:variant,"
    f"{ACT_TIME}:string,{METERS}:string,{GPS_LATITUDE}:string,"
    f"{GPS_LONGITUDE}:string,{GPS_SATELLITES}:string,{GPS_HDOP}:string,{_END}:string>>"
)

# Strict JSON: no single quotes; NaN and +/-Infinity are accepted as numbers.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# A decimal numeral: optional sign, digits with an optional point before,
# between or after them, optional exponent, with white space around it.
DECIMAL_NUMERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# An integer: optional sign and digits, nothing else.
INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"
# A text that is empty once white space is trimmed.
BLANK = r"^\s*\z"


def is_blank(text: Column) -> Column:
    """True when the text is empty after trimming white space (never null)."""
    return F.coalesce(text.rlike(BLANK), F.lit(True))


def coerce_double(text: Column) -> Column:
    """A numeral's value as a double; junk, NaN, infinities and overflow give null."""
    value = F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def coerce_bigint(text: Column) -> Column:
    """An integer numeral's value as a bigint; anything else or overflow gives null."""
    return F.when(text.rlike(INTEGER_NUMERAL), text.try_cast("bigint"))


def variant_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def one_json_value(text: Column) -> Column:
    """True when the whole text is exactly one JSON value: object, array, string, number, boolean or ``null``.

    The text is parsed as the first of two array elements.  The second is a
    number made from the text itself, so nothing inside the text can end the
    array early and still look whole.
    """
    mark = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", _JSON_OPTIONS)
    return F.coalesce(F.array_position(elements, mark) == 2, F.lit(False))


def _wrapped(text: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), _WRAPPED_SCHEMA, _JSON_OPTIONS)


def _single(wrapped: Column) -> Column:
    return (F.size(wrapped) == 2) & wrapped.getItem(0).isNotNull() & F.get(wrapped, F.lit(1))[_END].isNotNull()


def decode_object(text: Column) -> Column:
    """Parse a text as exactly one JSON object.

    Returns the object's fields as a struct, or null when the text is not one
    JSON object (blank, truncated, two objects, an array, a scalar, ``null``).
    """
    wrapped = _wrapped(text)
    return F.when(_single(wrapped), wrapped.getItem(0))


def explode_objects(df, text_col: str, keep: list[str], obj_col: str = "_obj", outer: bool = False):
    """Rows whose text is exactly one JSON object, with the object as ``obj_col``.

    The text is parsed once in a projection and the single object is emitted
    by ``explode``; other rows yield nothing, or with ``outer`` a null object.  The generator keeps the
    optimizer from inlining the parse into later filters and projections,
    which would otherwise run it once per use.
    """
    staged = df.select(*keep, _wrapped(F.col(text_col)).alias("_arr"))
    one = F.when(_single(F.col("_arr")), F.slice(F.col("_arr"), 1, 1))
    return staged.select(*keep, (F.explode_outer if outer else F.explode)(one).alias(obj_col))


def typed_fields(obj: Column) -> list[Column]:
    """Typed reading columns from a struct made by :func:`decode_object`."""
    cols = [
        coerce_bigint(obj[VEHICLE_ID]).alias("vehicle_id"),
        coerce_bigint(obj[EVENT_NO_TRIP]).alias("trip_id"),
        variant_string(obj[OPD_DATE]).alias("opd_date"),
    ]
    cols += [coerce_double(obj[key]).alias(name) for key, name in NUMERIC_FIELDS.items()]
    return cols
