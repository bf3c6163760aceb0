"""Schemas of raw CSV rows, topic records, trip messages and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw CSV headers, in file order; every field is read as text.
FHV_CSV_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID",
    "DOlocationID", "SR_Flag", "Affiliated_base_number",
]
GREEN_CSV_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]


def all_text(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


FHV_CSV_SCHEMA = all_text(FHV_CSV_COLUMNS)
GREEN_CSV_SCHEMA = all_text(GREEN_CSV_COLUMNS)
CSV_SCHEMAS = {"fhv": FHV_CSV_SCHEMA, "green": GREEN_CSV_SCHEMA}

# A topic record, in the shape a Kafka reader returns.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Topic names.
FHV_TOPIC = "fhv-trips"
GREEN_TOPIC = "green-trips"
TRIP_TOPICS = (FHV_TOPIC, GREEN_TOPIC)
COUNTS_TOPIC = "popular-pickup-location"
SUMS_TOPIC = "top-pickup-location"

# Fields of published trip messages, in message order.  Date-times travel as
# text and are parsed by the decoders, so both layouts can be accepted.  Text
# fields are read as VARIANT and kept only when they hold a JSON string.
FHV_MESSAGE_FIELDS = T.StructType([
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dispatch_num", T.VariantType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("affiliated_num", T.VariantType()),
])
GREEN_MESSAGE_FIELDS = T.StructType([
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("vendor_id", T.VariantType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
])
# The two fields the popularity tables declare.
TRIP_KEY_FIELDS = T.StructType([
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.StringType()),
])
# Window-result messages on the counts and sums topics.
WINDOW_RESULT_FIELDS = T.StructType([
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("pickup_count", T.LongType()),
])

# Declared tables, in declaration order (name, Spark SQL type).
DECLARED_TABLES = {
    "fhv_trips": [("pickup_location_id", "int"), ("pickup_datetime", "timestamp_ntz"),
                  ("proctime", "timestamp")],
    "green_trips": [("pickup_location_id", "int"), ("pickup_datetime", "timestamp_ntz"),
                    ("proctime", "timestamp")],
    "popular_pickup_location": [("window_start", "timestamp_ntz"),
                                ("window_end", "timestamp_ntz"),
                                ("pickup_location_id", "int"), ("pickup_count", "bigint")],
    "top_pickup_location": [("pickup_location_id", "int"), ("pickup_count", "bigint"),
                            ("window_start", "timestamp_ntz"), ("window_end", "timestamp_ntz")],
}
