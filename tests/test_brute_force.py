"""Queries without a SQL statement, checked against plain-Python versions.

The Python versions read the same tables with pandas and apply each rule
row by row; they are slow and obvious, which is the point.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pandas as pd
import pytest

from curbside.plans import ingest, trip_counts
from tests.conftest import sorted_rows

INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC_RE = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")


def py_int(t):
    if t is None or not INT_RE.match(t):
        return None
    v = int(t.strip())
    return v if -2**31 <= v < 2**31 else None


def py_dec(t):
    return float(t.strip()) if t is not None and DEC_RE.match(t) else None


def py_time(t, sep=" "):
    if t is None or not re.match(r"^\d{4}-\d{2}-\d{2}" + sep + r"\d{2}:\d{2}:\d{2}$", t):
        return None
    try:
        return dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def table(data_dir, name):
    df = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


def py_fhv(data_dir, strict):
    out, rejects = [], []
    for r in table(data_dir, "fhv_trip_rows").to_dict("records"):
        loc_text = r["PUlocationID"]
        if strict and (loc_text is None or loc_text == ""):
            continue
        vals = {"pickup_datetime": py_time(r["pickup_datetime"]),
                "dropoff_datetime": py_time(r["dropOff_datetime"]),
                "pickup_location_id": py_int(loc_text)}
        failed = next((k for k, v in vals.items() if v is None), None)
        row = (vals["pickup_location_id"], r["dispatching_base_num"], vals["pickup_datetime"],
               vals["dropoff_datetime"], r["Affiliated_base_number"])
        if strict:
            (rejects.append(("fhv", loc_text, r["pickup_datetime"], failed)) if failed
             else out.append(row))
        elif vals["pickup_location_id"] is not None:
            out.append(row)
    return out, rejects


GREEN_ORDER = [("pickup_datetime", "lpep_pickup_datetime", py_time),
               ("dropoff_datetime", "lpep_dropoff_datetime", py_time),
               ("pickup_location_id", "PULocationID", py_int),
               ("passenger_count", "passenger_count", py_int),
               ("trip_distance", "trip_distance", py_dec),
               ("tip_amount", "tip_amount", py_dec),
               ("fare_amount", "fare_amount", py_dec)]


def py_green(data_dir, strict):
    out, rejects = [], []
    for r in table(data_dir, "green_trip_rows").to_dict("records"):
        loc_text = r["PULocationID"]
        if strict and (loc_text is None or loc_text == ""):
            continue
        vals = {name: fn(r[raw]) for name, raw, fn in GREEN_ORDER}
        failed = next((k for k, v in vals.items() if v is None), None)
        row = (vals["pickup_location_id"], vals["passenger_count"], r["VendorID"],
               vals["pickup_datetime"], vals["dropoff_datetime"], vals["trip_distance"],
               vals["tip_amount"], vals["fare_amount"])
        if strict:
            (rejects.append(("green", loc_text, r["lpep_pickup_datetime"], failed)) if failed
             else out.append(row))
        elif vals["pickup_location_id"] is not None:
            out.append(row)
    return out, rejects


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cleaning_and_rejects(spark, request, which):
    d = request.getfixturevalue(which)
    fhv_pub, fhv_rej = py_fhv(d, strict=True)
    green_pub, green_rej = py_green(d, strict=True)
    assert sorted_rows(ingest.clean_fhv_trips_lenient(spark, d).collect()) == \
        sorted_rows(py_fhv(d, strict=False)[0])
    assert sorted_rows(ingest.clean_green_trips_lenient(spark, d).collect()) == \
        sorted_rows(py_green(d, strict=False)[0])
    assert sorted_rows(ingest.csv_reject_report(spark, d).collect()) == \
        sorted_rows(fhv_rej + green_rej)
    assert sorted_rows(ingest.publish_fhv_trips(spark, d).collect()) == sorted_rows(fhv_pub)
    assert sorted_rows(ingest.publish_green_trips(spark, d).collect()) == sorted_rows(green_pub)
    both = ingest.publish_trip_feeds(spark, d).collect()
    expected = [("fhv-trips", r[0], r[2], r[3]) for r in fhv_pub] + \
               [("green-trips", r[0], r[3], r[4]) for r in green_pub]
    assert sorted_rows(both) == sorted_rows(expected)


def py_messages(data_dir, topic=None):
    """Decoded JSON objects of a record table, with their record columns."""
    out = []
    for r in table(data_dir, "trip_messages").to_dict("records"):
        if topic and r["topic"] != topic:
            continue
        v = r["value"]
        if v is None or len(v) == 0:
            continue
        try:
            obj = json.loads(bytes(v).decode("utf-8"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append((r, obj))
    return out


def json_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def json_num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def json_str(v):
    return v if isinstance(v, str) else None


def json_time(v):
    return py_time(v, sep="[T ]") if isinstance(v, str) else None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_full_message_decoding(spark, request, which):
    d = request.getfixturevalue(which)
    fhv = [(r["partition"], r["offset"], json_int(o.get("pickup_location_id")),
            json_str(o.get("dispatch_num")), json_time(o.get("pickup_datetime")),
            json_time(o.get("dropoff_datetime")), json_str(o.get("affiliated_num")))
           for r, o in py_messages(d, "fhv-trips")]
    green = [(r["partition"], r["offset"], json_int(o.get("pickup_location_id")),
              json_int(o.get("passenger_count")), json_str(o.get("vendor_id")),
              json_time(o.get("pickup_datetime")), json_time(o.get("dropoff_datetime")),
              json_num(o.get("trip_distance")), json_num(o.get("tip_amount")),
              json_num(o.get("fare_amount")))
             for r, o in py_messages(d, "green-trips")]
    assert sorted_rows(trip_counts.decode_fhv_messages_full(spark, d).collect()) == sorted_rows(fhv)
    assert sorted_rows(trip_counts.decode_green_messages_full(spark, d).collect()) == \
        sorted_rows(green)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_strict_rejects(spark, request, which):
    d = request.getfixturevalue(which)
    expected = []
    for r in table(d, "trip_messages").to_dict("records"):
        v = r["value"]
        if v is None or len(v) == 0:
            continue
        try:
            obj = json.loads(bytes(v).decode("utf-8"))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            reason = "not_object"
        elif obj.get("pickup_location_id") is not None and \
                json_int(obj["pickup_location_id"]) is None:
            reason = "bad_location"
        elif obj.get("pickup_datetime") is not None and json_time(obj["pickup_datetime"]) is None:
            reason = "bad_pickup_datetime"
        else:
            continue
        expected.append((r["topic"], r["partition"], r["offset"], reason))
    assert sorted_rows(trip_counts.strict_decode_rejects(spark, d).collect()) == \
        sorted_rows(expected)


def _exact_counts(d, key_fn):
    c = Counter()
    for r, o in py_messages(d):
        k = key_fn(r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None))
        c[(k, json_int(o.get("pickup_location_id")))] += 1
    return c


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = Counter()
    hours = _exact_counts(d, lambda t: t.replace(minute=0, second=0, microsecond=0))
    for (hour, loc), _n in hours.items():
        if loc is not None:
            exact[hour] += 1
    got = {r["window_start"]: r["approx_locations"]
           for r in trip_counts.approx_distinct_locations_per_hour(spark, d).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_top_locations_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    counts = _exact_counts(d, lambda t: t.date())
    totals = Counter()
    for (day, _loc), n in counts.items():
        totals[day] += n
    got = {(r["day"], r["pickup_location_id"]): r["approx_count"]
           for r in trip_counts.approx_top_locations_per_day(spark, d).collect()}
    for (day, loc), n in counts.items():
        big_n = totals[day]
        if n >= 0.02 * big_n:
            assert (day, loc) in got
        if n < 0.01 * big_n:
            assert (day, loc) not in got
        if (day, loc) in got:
            assert abs(got[(day, loc)] - n) <= 0.01 * big_n
