"""Reading CSV trip files: empty fields stay '', missing trailing fields are NULL."""

from __future__ import annotations

import gzip

from curbside.schemas import FHV_CSV_COLUMNS, FHV_CSV_SCHEMA
from curbside.sources.csv_files import read_csv, read_csv_stream

# Made-up FHV lines: a complete one with empty fields, a short one, a quoted
# comma and quote, padded spaces, and a line ending in an empty field.
LINES = [
    "B70001,2019-01-05 11:04:10,2019-01-05 11:20:41,,,,B70009",
    "B00002,2019-01-01 00:31:00,2019-01-01 00:40:00,161",
    'B00003,"2019-01-01 00:32:00","x,""y""", 48 ,,1,',
    "b00004 ,2019-01-01 00:33:00,2019-01-01 00:34:00,0,12,1,B99999",
]
EXPECTED = [
    ("B70001", "2019-01-05 11:04:10", "2019-01-05 11:20:41", "", "", "", "B70009"),
    ("B00002", "2019-01-01 00:31:00", "2019-01-01 00:40:00", "161", None, None, None),
    ("B00003", "2019-01-01 00:32:00", 'x,"y"', " 48 ", "", "1", ""),
    ("b00004 ", "2019-01-01 00:33:00", "2019-01-01 00:34:00", "0", "12", "1", "B99999"),
]


def _write(folder):
    folder.mkdir()
    for i in range(2):
        with gzip.open(folder / f"part-{i}.csv.gz", "wt") as f:
            f.write(",".join(FHV_CSV_COLUMNS) + "\n")
            f.write("\n".join(LINES[i * 2:(i + 1) * 2]) + "\n")


def test_batch_read_keeps_empty_and_missing_apart(spark, tmp_path):
    _write(tmp_path / "csv")
    got = sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "csv"), FHV_CSV_SCHEMA).collect())
    assert got == sorted(EXPECTED)


def test_a_narrow_projection_still_sees_short_lines(spark, tmp_path):
    # Reading two columns must not lose the difference between '' and missing.
    _write(tmp_path / "csv")
    df = read_csv(spark, str(tmp_path / "csv"), FHV_CSV_SCHEMA)
    got = sorted(tuple(r) for r in df.select("dispatching_base_num", "Affiliated_base_number")
                 .collect())
    assert got == sorted((e[0], e[6]) for e in EXPECTED)


def test_stream_read_matches_batch(spark, tmp_path):
    _write(tmp_path / "csv")
    stream = read_csv_stream(spark, str(tmp_path / "csv"), FHV_CSV_SCHEMA)
    query = (stream.select("dispatching_base_num", "Affiliated_base_number").writeStream
             .format("memory").queryName("csv_stream_test")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted(tuple(r) for r in spark.table("csv_stream_test").collect())
    assert got == sorted((e[0], e[6]) for e in EXPECTED)
