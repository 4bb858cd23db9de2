"""Command line: run the flow's jobs on a Spark cluster.

    python -m waybill land     --kafka-servers HOST:PORT --topic T --user U --password-file F --ca-file C
                               --landing DIR --checkpoint DIR [--earliest] [--continuous]
    python -m waybill land     --log-files DIR --landing DIR --checkpoint DIR
    python -m waybill load     --landing DIR [--landing DIR ...] --table DIR [--initial PATH] [--quarantine DIR]
    python -m waybill load-database --landing DIR [--landing DIR ...] --url jdbc:postgresql://HOST/DB --target TABLE
                               --user U --password-file F --ca-file C [--quarantine DIR] [--dry-run]
    python -m waybill publish  --events PATH --kafka-servers HOST:PORT --topic T --user U --password-file F --ca-file C
    python -m waybill compact  --landing DIR --output DIR
    python -m waybill report   NAME --tables DIR --output DIR

Secrets are read from files and never printed. Outputs are written to new
paths only; an existing output path is an error, never overwritten.
"""

import argparse
import sys
from pathlib import Path

from waybill.session import build_session


def _secret(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").strip()


def _source(spark, args):
    from waybill.sources import log

    if args.log_files:
        return log.envelope_stream(spark, args.log_files)
    for name in ("kafka_servers", "topic", "user", "password_file", "ca_file"):
        if not getattr(args, name):
            raise SystemExit(f"--{name.replace('_', '-')} is required for a Kafka source")
    opts = log.kafka_options(
        args.kafka_servers,
        args.topic,
        args.user,
        _secret(args.password_file),
        _secret(args.ca_file),
        "earliest" if args.earliest else "latest",
    )
    return log.kafka_stream(spark, opts)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land the message log as JSON Lines")
    for flag in ("--kafka-servers", "--topic", "--user", "--password-file", "--ca-file", "--log-files"):
        land.add_argument(flag)
    land.add_argument("--landing", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--earliest", action="store_true", help="start from the earliest offsets on a first run")
    land.add_argument("--continuous", action="store_true", help="keep running instead of stopping when drained")

    load = sub.add_parser("load", help="load landing folders into the shipment table")
    load.add_argument("--landing", action="append", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--initial", help="existing Parquet shipment table to start from")
    load.add_argument("--quarantine")
    load.add_argument("--include-uncommitted", action="store_true")

    drain = sub.add_parser("drain-then-load", help="drain the log into a new landing folder, then load all")
    for flag in ("--kafka-servers", "--topic", "--user", "--password-file", "--ca-file", "--log-files"):
        drain.add_argument(flag)
    drain.add_argument("--earliest", action="store_true")
    drain.add_argument("--landing", action="append", required=True, help="landing folders; the last one is drained into")
    drain.add_argument("--checkpoint", required=True)
    drain.add_argument("--table", required=True)
    drain.add_argument("--initial")
    drain.add_argument("--quarantine")

    database = sub.add_parser("load-database", help="load landing folders into a PostgreSQL table")
    database.add_argument("--landing", action="append", required=True)
    for flag in ("--url", "--target", "--user", "--password-file", "--ca-file"):
        database.add_argument(flag, required=True)
    database.add_argument("--quarantine")
    database.add_argument("--dry-run", action="store_true", help="print the statements instead of connecting")

    publish = sub.add_parser("publish", help="publish a table of events to a topic as keyed JSON records")
    publish.add_argument("--events", required=True, help="Parquet table of event_id, source, message, sent_at")
    for flag in ("--kafka-servers", "--topic", "--user", "--password-file", "--ca-file"):
        publish.add_argument(flag, required=True)

    compact = sub.add_parser("compact", help="rewrite landing folders as one partitioned Parquet table")
    compact.add_argument("--landing", action="append", required=True)
    compact.add_argument("--output", required=True)

    report = sub.add_parser("report", help="run one report over a folder of tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"waybill-{args.command}")

    if args.command == "land":
        from waybill.streaming import ingest

        stream = _source(spark, args)
        if args.continuous:
            ingest.start_landing(stream, args.landing, args.checkpoint).awaitTermination()
        else:
            ingest.ingest_available_now(stream, args.landing, args.checkpoint)
    elif args.command in ("load", "drain-then-load"):
        from waybill.plans import load as plans
        from waybill.sources.table import ShipmentTable

        table = ShipmentTable(spark, args.table, initial=args.initial)
        quarantine = plans.QuarantineTable(spark, args.quarantine) if args.quarantine else None
        if args.command == "load":
            report_ = plans.load_landing_batch(
                spark, args.landing, table, quarantine=quarantine, include_uncommitted=args.include_uncommitted
            )
        else:
            report_ = plans.drain_then_load(
                spark, _source(spark, args), args.landing, args.checkpoint, table, quarantine=quarantine
            )
        print(report_)
    elif args.command == "load-database":
        from waybill.plans import load as plans
        from waybill.sources.jdbc import connection_properties, staging_name

        if args.dry_run:
            for row in plans.database_load_statements(spark, args.landing, args.target, staging_name(args.target)).orderBy("step").collect():
                print(f"-- {row.action}: {row.affected} rows\n{row.statement};")
        else:
            quarantine = plans.QuarantineTable(spark, args.quarantine) if args.quarantine else None
            properties = connection_properties(args.user, _secret(args.password_file), args.ca_file)
            print(plans.load_landing_to_database(spark, args.landing, args.url, args.target, properties, quarantine=quarantine))
    elif args.command == "publish":
        from waybill.functions.codec import encode_keyed_json
        from waybill.sources.log import kafka_publish_options
        from waybill.sources.publish import publish_to_kafka

        options = kafka_publish_options(args.kafka_servers, args.topic, args.user, _secret(args.password_file), _secret(args.ca_file))
        publish_to_kafka(encode_keyed_json(spark.read.parquet(args.events)), options)
    elif args.command == "compact":
        from waybill.plans import load as plans
        from waybill.sources.table import LandingTable

        plans.compact_landing_files(spark, args.landing, LandingTable(spark, args.output))
    else:
        from waybill.plans import jobs, stream_jobs

        job = getattr(jobs, args.name, None) or getattr(stream_jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            raise SystemExit(f"unknown report {args.name!r}")
        job(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
