"""The command line: list jobs, run one, write its result."""

from curbside.__main__ import main
from curbside.jobs import JOBS
from curbside.plans import trip_counts
from tests.conftest import rows_of


def test_every_job_has_a_description():
    assert all((job.__doc__ or "").strip() for job in JOBS.values())


def test_run_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "busiest")
    assert main(["run", "busiest-30m", small_dir, out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(
        trip_counts.busiest_location_30m(spark, small_dir))


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)
