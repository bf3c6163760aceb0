"""The trip table: a file delivered again replaces its earlier trips."""

from __future__ import annotations

import gzip

from curbside.plans.history import TripHistory
from curbside.schemas import FHV_CSV_COLUMNS


def deliver(folder, **files: list[str]) -> str:
    """Made-up FHV files: a location and a pickup minute in each line."""
    folder.mkdir()
    for name, lines in files.items():
        rows = [",".join(FHV_CSV_COLUMNS)]
        for line in lines:
            location, minute = line.split("@")
            rows.append(f"B1,2019-01-05 10:{minute}:00,2019-01-05 11:00:00,{location},5,,B1")
        with gzip.open(folder / f"{name}.csv.gz", "wt") as out:
            out.write("\n".join(rows) + "\n")
    return str(folder)


def found(spark, table) -> list[tuple[int, int]]:
    return sorted((r.pickup_location_id, r.pickup_datetime.minute) for r in table.trips(spark).collect())


def test_last_delivery_counts(spark, tmp_path):
    table = TripHistory(str(tmp_path / "table"))
    assert table.trips(spark).isEmpty()
    table.load(spark, "fhv", deliver(tmp_path / "1", a=["1@01", "2@02"], b=["3@03", "x@04"], c=["9@09"]))
    assert found(spark, table) == [(1, 1), (2, 2), (3, 3), (9, 9)]
    assert [r.location_text for r in table.quarantine(spark).collect()] == ["x"]
    again = deliver(tmp_path / "2", a=["1@01", "1@01", "y@05"], b=["3@33"], c=["@10"])
    for _ in range(2):
        table.load(spark, "fhv", again)
        assert found(spark, table) == [(1, 1), (1, 1), (3, 33)]
        assert [r.location_text for r in table.quarantine(spark).collect()] == ["y"]
    # A load that stopped before its list of files was complete does not count.
    (tmp_path / "table" / sorted(p.name for p in (tmp_path / "table").iterdir())[-1] / "files" / "_SUCCESS").unlink()
    (tmp_path / "table" / sorted(p.name for p in (tmp_path / "table").iterdir())[-2] / "files" / "_SUCCESS").unlink()
    assert found(spark, table) == [(1, 1), (2, 2), (3, 3), (9, 9)]


def test_replaced_loads_are_not_read(spark, tmp_path):
    table = TripHistory(str(tmp_path / "table"))
    for n in (1, 2, 3):
        table.load(spark, "fhv", deliver(tmp_path / str(n), a=[f"{n}@01", "x@02"]))
    assert {path.split("/table/")[1].split("-")[0] for path in table.trips(spark).inputFiles()
            if "/lines/" in path} == {f"{3:012d}"}
    assert found(spark, table) == [(3, 1)]
    assert [(r.location_text, r.pickup_text) for r in table.quarantine(spark).collect()] == [
        ("x", "2019-01-05 10:02:00")]
