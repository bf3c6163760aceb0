"""Conversion of raw CSV trip rows into typed trips.

A row whose pickup location is NULL or empty is dropped before anything is
parsed.  Strict conversion (used for publishing) keeps a row only when every
converted field parses, and otherwise names the first field that failed, in
the order the conversion checks them; such rows are quarantined.  Lenient
conversion keeps every row with an integer location and turns unparsable
fields into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.rows import keep_rows
from curbside.functions.text import (is_blank_or_null, parse_datetime, parse_decimal,
                                     parse_int)

# (output field, raw CSV column, parser) in the order strict conversion checks them.
FHV_CONVERSIONS = [
    ("pickup_datetime", "pickup_datetime", parse_datetime),
    ("dropoff_datetime", "dropOff_datetime", parse_datetime),
    ("pickup_location_id", "PUlocationID", parse_int),
]
GREEN_CONVERSIONS = [
    ("pickup_datetime", "lpep_pickup_datetime", parse_datetime),
    ("dropoff_datetime", "lpep_dropoff_datetime", parse_datetime),
    ("pickup_location_id", "PULocationID", parse_int),
    ("passenger_count", "passenger_count", parse_int),
    ("trip_distance", "trip_distance", parse_decimal),
    ("tip_amount", "tip_amount", parse_decimal),
    ("fare_amount", "fare_amount", parse_decimal),
]

# Published message fields, in message order: (name, expression source).
FHV_FIELDS = ["pickup_location_id", "dispatch_num", "pickup_datetime", "dropoff_datetime",
              "affiliated_num"]
GREEN_FIELDS = ["pickup_location_id", "passenger_count", "vendor_id", "pickup_datetime",
                "dropoff_datetime", "trip_distance", "tip_amount", "fare_amount"]

FHV_LOCATION = "PUlocationID"
GREEN_LOCATION = "PULocationID"
FHV_PICKUP = "pickup_datetime"
GREEN_PICKUP = "lpep_pickup_datetime"


def _passthrough(feed: str) -> dict[str, Column]:
    if feed == "fhv":
        return {"dispatch_num": F.col("dispatching_base_num"),
                "affiliated_num": F.col("Affiliated_base_number")}
    return {"vendor_id": F.col("VendorID")}


def _spec(feed: str):
    if feed == "fhv":
        return FHV_CONVERSIONS, FHV_FIELDS, FHV_LOCATION, FHV_PICKUP
    if feed == "green":
        return GREEN_CONVERSIONS, GREEN_FIELDS, GREEN_LOCATION, GREEN_PICKUP
    raise ValueError(f"unknown feed {feed!r}")


def _first(failures: list[tuple[str, Column]]) -> Column:
    """Name of the first field whose condition holds, else NULL."""
    return F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in failures])


def convert(rows: DataFrame, feed: str, keep=()) -> DataFrame:
    """Rows with a non-blank location, typed, with ``failed_field`` (or NULL).

    Columns of ``rows`` named in ``keep`` come along.

    Also carries ``location_text`` and ``pickup_text``, the raw texts, for
    quarantine reports.  Every field is parsed once per row.
    """
    conversions, fields, location, pickup = _spec(feed)
    typed = {name: parser(F.col(raw)) for name, raw, parser in conversions} | _passthrough(feed)
    parsed = rows.where(~is_blank_or_null(F.col(location))).select(
        *keep, *[typed[f].alias(f) for f in fields],
        F.col(location).alias("location_text"), F.col(pickup).alias("pickup_text"))
    return parsed.withColumn("failed_field", _first(
        [(name, F.col(name).isNull()) for name, _, _ in conversions]))


def rejected(rows: DataFrame, feed: str) -> DataFrame:
    """Rows with a location that fail strict conversion, and the first failure."""
    conversions, _, location, pickup = _spec(feed)
    failed = _first([(name, parser(F.col(raw)).isNull()) for name, raw, parser in conversions])
    columns = {"feed": F.lit(feed), "location_text": F.col(location),
               "pickup_text": F.col(pickup), "failed_field": failed}
    return keep_rows(rows.where(~is_blank_or_null(F.col(location))), columns,
                     F.col("failed_field").isNotNull())


def pickups(rows: DataFrame, feed: str) -> DataFrame:
    """Location and pickup time of the rows in which both parse."""
    _, _, location, pickup = _spec(feed)
    return keep_rows(rows, {"pickup_location_id": parse_int(F.col(location)),
                            "pickup_datetime": parse_datetime(F.col(pickup))},
                     F.col("pickup_location_id").isNotNull() & F.col("pickup_datetime").isNotNull())


def clean_lenient(rows: DataFrame, feed: str) -> DataFrame:
    """Rows whose location is an integer; other unparsable fields become NULL."""
    conversions, fields, _, _ = _spec(feed)
    typed = {name: parser(F.col(raw)) for name, raw, parser in conversions}
    typed.update(_passthrough(feed))
    return keep_rows(rows, {f: typed[f] for f in fields},
                     F.col("pickup_location_id").isNotNull())
