"""Lenient and strict JSON decoding on made-up message values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.functions.messages import (decode_lenient, encode_json, strict_parts,
                                         strict_reject_reason, with_message_datetimes)
from curbside.operators import decoding
from curbside.schemas import TRIP_KEY_FIELDS

# Made-up topic values covering every kind of damage.
VALUES = [
    ('{"pickup_location_id": 7, "pickup_datetime": "2019-01-01T00:00:01"}', True, 7, "ok"),
    ('{"pickup_location_id": 8, "pickup_datetime": "2019-01-01 00:00:02", "x": "y"}', True, 8, "ok"),
    ('{"pickup_location_id": "x", "pickup_datetime": "2019-01-01T00:00:03"}', True, None,
     "bad_location"),
    ('{"pickup_location_id": null}', True, None, "ok"),
    ('{"pickup_datetime": "2019-13-45T99:00:00", "pickup_location_id": 9}', True, 9,
     "bad_pickup_datetime"),
    ('{}', True, None, "ok"),
    ('[{"pickup_location_id": 1}]', False, None, "not_object"),
    ('"{\'pickup_location_id"', False, None, "not_object"),
    ('not json', False, None, "not_object"),
    ('{"pickup_location_id": 12, "pickup_dat', False, None, "not_object"),
    ('', False, None, None),
    (None, False, None, None),
    ('{"pickup_location_id": 1.0}', True, None, "bad_location"),
    ('{"pickup_location_id": 13, "x": {"y": "}"}}', True, 13, "ok"),
    ('{"pickup_location_id": 14} ', True, 14, "ok"),
    ('{"pickup_location_id": 15} x}', False, None, "not_object"),
]


def _records(spark):
    rows = [(i, None if v is None else bytearray(v.encode())) for i, (v, *_rest) in enumerate(VALUES)]
    return spark.createDataFrame(rows, "offset bigint, value binary")


def test_lenient_keeps_objects_only(spark):
    out = decode_lenient(_records(spark), TRIP_KEY_FIELDS, keep=("offset",))
    got = {r["offset"]: r["pickup_location_id"] for r in out.collect()}
    expected = {i: loc for i, (_, keep, loc, _r) in enumerate(VALUES) if keep}
    assert got == expected


def test_message_datetimes_accept_t_and_space(spark):
    out = with_message_datetimes(decode_lenient(_records(spark), TRIP_KEY_FIELDS,
                                                keep=("offset",)), ["pickup_datetime"])
    got = {r["offset"]: r["pickup_datetime"] for r in out.collect()}
    assert got[0] == dt.datetime(2019, 1, 1, 0, 0, 1)
    assert got[1] == dt.datetime(2019, 1, 1, 0, 0, 2)
    assert got[4] is None


def test_strict_reasons(spark):
    parts = strict_parts(F.col("value").cast("string"))
    staged = _records(spark).select("offset", *[c.alias(n) for n, c in parts.items()])
    out = staged.select("offset", strict_reject_reason(F.col("_text"), F.col("_p"),
                                                       F.col("_raw_location")).alias("r"))
    got = {r["offset"]: r["r"] for r in out.collect()}
    expected = {i: (None if reason == "ok" else reason) for i, (*_x, reason) in enumerate(VALUES)}
    assert got == expected


def test_encode_keeps_order_nulls_and_t(spark):
    df = spark.createDataFrame([(264, None, dt.datetime(2018, 12, 21, 15, 17, 29), 0.0)],
                               "a int, b string, t timestamp_ntz, d double")
    text = df.select(encode_json(["a", "b", "t", "d"]).alias("j")).first()["j"]
    assert text == '{"a":264,"b":null,"t":"2018-12-21T15:17:29","d":0.0}'


def test_text_fields_must_be_json_strings(spark):
    from curbside.schemas import FHV_MESSAGE_FIELDS
    # Made-up FHV messages with a number and an object where text belongs.
    values = ['{"dispatch_num": "B1", "affiliated_num": ""}',
              '{"dispatch_num": 5, "affiliated_num": {"a": 1}}']
    records = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(values)],
                                    "offset bigint, value binary")
    out = decode_lenient(records, FHV_MESSAGE_FIELDS, keep=("offset",))
    got = {r["offset"]: (r["dispatch_num"], r["affiliated_num"]) for r in out.collect()}
    assert got == {0: ("B1", ""), 1: (None, None)}


@pytest.mark.parametrize("text", [
    "{'pickup_location_id': 5}", '{"pickup_location_id": 5} junk',
    '{"pickup_location_id": 5}{"pickup_location_id": 6}', '{"pickup_location_id": NaN}', "NaN"])
def test_text_that_is_not_one_json_object_is_no_trip(spark, text):
    """Made-up damaged messages are skipped leniently and rejected strictly."""
    records = spark.createDataFrame(
        [("fhv-trips", 0, 0, bytearray(text.encode()))],
        "topic string, partition int, offset long, value binary").withColumn(
            "timestamp", F.lit("2023-03-06 00:00:00").cast("timestamp"))
    assert decoding.trip_arrivals(records).count() == 0
    assert [r.reason for r in decoding.strict_rejects(records).collect()] == ["not_object"]
