"""Whole jobs over a data folder: one function ``(spark, data_dir) -> DataFrame`` per query.

``data_dir`` holds the parquet tables ``fhv_trip_rows``, ``green_trip_rows``
(raw CSV rows), ``trip_messages``, ``pickup_count_messages`` and
``pickup_sum_messages`` (topic records).  Jobs that write get a fresh folder
under the session's shared checkpoint folder.
"""
