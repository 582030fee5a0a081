"""Command line for the batch, incremental and streaming jobs.

    python -m contrail etl --tables DIR --warehouse DIR
    python -m contrail job NAME --tables DIR [--out DIR]
    python -m contrail incremental --tables DIR --state DIR [--files-per-batch N]
    python -m contrail stream --landing DIR --state DIR --checkpoint DIR [--continuous]

The session comes from ``spark-submit`` (or a local default); jobs that keep
intermediate tables write below its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from contrail.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("etl", help="scan, clean, enrich, stage and fully reload the star schema")
    etl.add_argument("--tables", required=True)
    etl.add_argument("--warehouse", required=True)
    etl.add_argument("--language", default="en")

    job = sub.add_parser("job", help="run one catalogued job and show or write its result")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", help="write the result as Parquet here instead of showing it")

    inc = sub.add_parser("incremental", help="load newly listed export files into a keyed state")
    inc.add_argument("--tables", required=True)
    inc.add_argument("--state", required=True)
    inc.add_argument("--files-per-batch", type=int, default=1)

    stream = sub.add_parser("stream", help="keep staging current as export files land")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-trigger", type=int, default=1)
    stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    from contrail.plans import jobs, pipeline
    from contrail.sources.exports import METRIC_POINT_FIELDS

    if args.command == "etl":
        t = jobs.inputs(spark, args.tables, METRIC_POINT_FIELDS)
        pipeline.run_flight_etl(t.exports, t.listing, t.weekday_names, pipeline.Warehouse(args.warehouse), args.language).show()
    elif args.command == "job":
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_") or not callable(fn):
            print(f"unknown job: {args.name}", file=sys.stderr)
            return 2
        result = fn(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    elif args.command == "incremental":
        from contrail.plans.incremental import IncrementalLoader

        t = jobs.inputs(spark, args.tables)
        loader = IncrementalLoader(spark, args.state)
        batches = loader.load_all(t.exports, t.listing, t.weekday_names, args.files_per_batch)
        print(f"loaded {batches} batches")
    elif args.command == "stream":
        from contrail.streaming.flights import FlightStream, export_stream

        flow = FlightStream(spark, args.state)
        query = flow.start(
            export_stream(spark, args.landing, args.files_per_trigger), args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()
    return 0
