"""Run one job over a data folder and write its result, or serve a live pipeline.

    python -m curbside list
    spark-submit --py-files curbside.zip curbside/__main__.py run popularity-10m /data/trips /out/p
    spark-submit ... curbside/__main__.py live py broker:9092 /shared/popularity
"""

from __future__ import annotations

import argparse
import sys

from curbside.jobs import JOBS
from curbside.runtime import build_session
from curbside.sources.topics import KafkaTopics
from curbside.streaming.presets import PRESETS, serve


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="curbside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    run.add_argument("output", help="folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    live = sub.add_parser("live", help="run a preset over Kafka topics until it is stopped")
    live.add_argument("preset", choices=sorted(PRESETS))
    live.add_argument("brokers", help="Kafka bootstrap servers")
    live.add_argument("folder", help="shared folder for progress and outputs; a restart resumes there")
    live.add_argument("--lateness", help="how long a window waits for late records")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0

    if args.command == "live":
        spark = build_session(app_name=f"curbside-live-{args.preset}")
        serve(spark, KafkaTopics(args.brokers), PRESETS[args.preset], args.folder, args.lateness)
        return 0

    spark = build_session(app_name=f"curbside-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
