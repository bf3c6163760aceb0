"""Expected-result SQL (DuckDB) for the ingest and full-decode jobs, used by tests.

Each statement restates a job's rules over the raw tables: integer texts,
plain decimals, exact date-time layouts, JSON type checks.
"""

_INT = r"regexp_full_match({c}, '\s*[+-]?[0-9]+\s*')"
_DEC = r"regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')"
_TIME = r"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"


def _int(c: str) -> str:
    return f"CASE WHEN {_INT.format(c=c)} THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _dec(c: str) -> str:
    return f"CASE WHEN {_DEC.format(c=c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _time(c: str) -> str:
    return f"CASE WHEN {_TIME.format(c=c)} THEN TRY_CAST({c} AS TIMESTAMP) END"


_FHV_TYPED = f"""fhv AS (
  SELECT {_int('PUlocationID')} AS pickup_location_id, dispatching_base_num AS dispatch_num,
         {_time('pickup_datetime')} AS pickup_datetime,
         {_time('dropOff_datetime')} AS dropoff_datetime,
         Affiliated_base_number AS affiliated_num,
         PUlocationID AS location_text, pickup_datetime AS pickup_text
  FROM fhv_trip_rows
)"""

_GREEN_TYPED = f"""green AS (
  SELECT {_int('PULocationID')} AS pickup_location_id, {_int('passenger_count')} AS passenger_count,
         VendorID AS vendor_id, {_time('lpep_pickup_datetime')} AS pickup_datetime,
         {_time('lpep_dropoff_datetime')} AS dropoff_datetime,
         {_dec('trip_distance')} AS trip_distance, {_dec('tip_amount')} AS tip_amount,
         {_dec('fare_amount')} AS fare_amount,
         PULocationID AS location_text, lpep_pickup_datetime AS pickup_text
  FROM green_trip_rows
)"""

_FHV_FAILED = """CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime'
            WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime'
            WHEN pickup_location_id IS NULL THEN 'pickup_location_id' END"""
_GREEN_FAILED = """CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime'
            WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime'
            WHEN pickup_location_id IS NULL THEN 'pickup_location_id'
            WHEN passenger_count IS NULL THEN 'passenger_count'
            WHEN trip_distance IS NULL THEN 'trip_distance'
            WHEN tip_amount IS NULL THEN 'tip_amount'
            WHEN fare_amount IS NULL THEN 'fare_amount' END"""

LENIENT_FHV_TRIPS_SQL = f"""WITH {_FHV_TYPED}
SELECT pickup_location_id, dispatch_num, pickup_datetime, dropoff_datetime, affiliated_num
FROM fhv WHERE pickup_location_id IS NOT NULL"""

LENIENT_GREEN_TRIPS_SQL = f"""WITH {_GREEN_TYPED}
SELECT pickup_location_id, passenger_count, vendor_id, pickup_datetime, dropoff_datetime,
       trip_distance, tip_amount, fare_amount
FROM green WHERE pickup_location_id IS NOT NULL"""

PUBLISHED_FHV_TRIPS_SQL = f"""WITH {_FHV_TYPED}
SELECT pickup_location_id, dispatch_num, pickup_datetime, dropoff_datetime, affiliated_num
FROM fhv WHERE location_text <> '' AND ({_FHV_FAILED}) IS NULL"""

PUBLISHED_GREEN_TRIPS_SQL = f"""WITH {_GREEN_TYPED}
SELECT pickup_location_id, passenger_count, vendor_id, pickup_datetime, dropoff_datetime,
       trip_distance, tip_amount, fare_amount
FROM green WHERE location_text <> '' AND ({_GREEN_FAILED}) IS NULL"""

PUBLISHED_TRIP_FEEDS_SQL = f"""WITH {_FHV_TYPED}, {_GREEN_TYPED}
SELECT 'fhv-trips' AS topic, pickup_location_id, pickup_datetime, dropoff_datetime
FROM fhv WHERE location_text <> '' AND ({_FHV_FAILED}) IS NULL
UNION ALL
SELECT 'green-trips', pickup_location_id, pickup_datetime, dropoff_datetime
FROM green WHERE location_text <> '' AND ({_GREEN_FAILED}) IS NULL"""

CSV_REJECTS_SQL = f"""WITH {_FHV_TYPED}, {_GREEN_TYPED}
SELECT 'fhv' AS feed, location_text, pickup_text, {_FHV_FAILED} AS failed_field
FROM fhv WHERE location_text <> '' AND ({_FHV_FAILED}) IS NOT NULL
UNION ALL
SELECT 'green', location_text, pickup_text, {_GREEN_FAILED}
FROM green WHERE location_text <> '' AND ({_GREEN_FAILED}) IS NOT NULL"""

_OBJECTS = """objects AS (
  SELECT topic, "partition", "offset", j
  FROM (SELECT *, decode(value) AS j FROM trip_messages WHERE value IS NOT NULL)
  WHERE j <> '' AND (CASE WHEN json_valid(j) THEN json_type(j) END) = 'OBJECT'
)"""


def _json_int(f: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.{f}') AS {sql_type}) END")


def _json_str(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN j ->> '$.{f}' END"


def _json_num(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(j, '$.{f}') AS DOUBLE) END")


def _json_time(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' AND regexp_full_match(j ->> '$.{f}', "
            r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') "
            f"THEN TRY_CAST(replace(j ->> '$.{f}', 'T', ' ') AS TIMESTAMP) END")


DECODED_FHV_MESSAGES_SQL = f"""WITH {_OBJECTS}
SELECT "partition", "offset", {_json_int('pickup_location_id')} AS pickup_location_id,
       {_json_str('dispatch_num')} AS dispatch_num,
       {_json_time('pickup_datetime')} AS pickup_datetime,
       {_json_time('dropoff_datetime')} AS dropoff_datetime,
       {_json_str('affiliated_num')} AS affiliated_num
FROM objects WHERE topic = 'fhv-trips'"""

DECODED_GREEN_MESSAGES_SQL = f"""WITH {_OBJECTS}
SELECT "partition", "offset", {_json_int('pickup_location_id')} AS pickup_location_id,
       {_json_int('passenger_count')} AS passenger_count, {_json_str('vendor_id')} AS vendor_id,
       {_json_time('pickup_datetime')} AS pickup_datetime,
       {_json_time('dropoff_datetime')} AS dropoff_datetime,
       {_json_num('trip_distance')} AS trip_distance, {_json_num('tip_amount')} AS tip_amount,
       {_json_num('fare_amount')} AS fare_amount
FROM objects WHERE topic = 'green-trips'"""

STRICT_REJECTS_SQL = f"""WITH m AS (
  SELECT topic, "partition", "offset", decode(value) AS j
  FROM trip_messages WHERE value IS NOT NULL
), checked AS (
  SELECT topic, "partition", "offset", is_object,
         CASE WHEN is_object THEN raw ELSE '{{}}' END AS j
  FROM (SELECT *, j AS raw, coalesce((CASE WHEN json_valid(j) THEN json_type(j) END) = 'OBJECT',
                                     false) AS is_object
        FROM m WHERE j <> '')
), judged AS (
  SELECT topic, "partition", "offset",
         CASE WHEN NOT is_object THEN 'not_object'
              WHEN json_type(j, '$.pickup_location_id') <> 'NULL' AND
                   {_json_int('pickup_location_id')} IS NULL THEN 'bad_location'
              WHEN json_type(j, '$.pickup_datetime') <> 'NULL' AND
                   {_json_time('pickup_datetime')} IS NULL THEN 'bad_pickup_datetime'
         END AS reason
  FROM checked
)
SELECT * FROM judged WHERE reason IS NOT NULL"""

TRIP_ENDS_SQL = f"""SELECT * FROM (
  SELECT {_time('pickup_datetime')} AS left_at, {_int('PUlocationID')} AS left_from,
         {_time('dropOff_datetime')} AS reached_at, {_int('DOlocationID')} AS reached
  FROM fhv_trip_rows
  UNION ALL
  SELECT {_time('lpep_pickup_datetime')}, {_int('PULocationID')},
         {_time('lpep_dropoff_datetime')}, {_int('DOLocationID')}
  FROM green_trip_rows
) WHERE left_at IS NOT NULL AND left_from IS NOT NULL
    AND reached_at IS NOT NULL AND reached IS NOT NULL"""

TRIP_HISTORY_SQL = f"""SELECT 'fhv' AS feed, pickup_location_id, pickup_datetime, dropoff_datetime,
       dispatch_num, affiliated_num, NULL AS vendor_id, NULL AS passenger_count, NULL AS trip_distance,
       NULL AS tip_amount, NULL AS fare_amount
FROM ({PUBLISHED_FHV_TRIPS_SQL})
UNION ALL
SELECT 'green', pickup_location_id, pickup_datetime, dropoff_datetime, NULL, NULL, vendor_id,
       passenger_count, trip_distance, tip_amount, fare_amount
FROM ({PUBLISHED_GREEN_TRIPS_SQL})"""
