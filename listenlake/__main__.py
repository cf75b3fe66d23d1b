"""Command line: run the ingest stream or the daily batch.

    python -m listenlake batch --lake s3a://bucket/lake/data --root s3a://bucket/lake \\
        --output s3a://bucket/lake/daily/2026-03-31

    spark-submit --py-files listenlake.zip \\
        --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version> \\
        listenlake/__main__.py ingest --servers broker:9092 --topic listen-events \\
        --lake s3a://bucket/lake/data --checkpoint s3a://bucket/lake/checkpoint

Both use the session the launcher configures; set ``spark.checkpoint.dir`` to
shared storage.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from listenlake.session import build_session


def _parse_time(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="listenlake")
    commands = parser.add_subparsers(dest="command", required=True)

    ingest = commands.add_parser("ingest", help="stream the topic into the Parquet lake")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers (with --topic)")
    source.add_argument("--archive", help="folder of Parquet files holding topic records")
    source.add_argument("--landing", help="folder of JSON-lines text files")
    ingest.add_argument("--topic")
    ingest.add_argument("--max-files", type=int, default=1, help="files per trigger for --archive/--landing")
    ingest.add_argument("--lake", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--max-offsets", type=int, default=5000, help="topic records per micro-batch at most")
    ingest.add_argument("--min-partitions", type=int, help="split each topic batch over this many tasks")
    ingest.add_argument("--console", action="store_true", help="also echo each micro-batch")
    ingest.add_argument("--sessions", help="also keep the listening sessions in this folder up to date")
    ingest.add_argument("--quarantine", help="also set faulty topic records aside in this folder (not with --landing)")
    ingest.add_argument("--backfill", action="store_true", help="process what is available, then stop")

    daily = commands.add_parser("batch", help="gates, views, marts, checks, recommender, output gate")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--root", help="folder holding the lake's data/ folder, listed for freshness")
    daily.add_argument("--listing", help="a stored Parquet listing of the bucket instead of --root")
    daily.add_argument("--output", required=True)
    daily.add_argument("--now", help="logical run time, ISO-8601 (default: now, UTC)")
    daily.add_argument("--db", default="music_analytics")

    compact = commands.add_parser("compact", help="rewrite the lake as few large files by event day")
    compact.add_argument("--lake", required=True)
    compact.add_argument("--target", required=True, help="new folder for the compacted lake")

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "compact":
        from listenlake.sources.compaction import compact_lake

        compact_lake(spark, args.lake, args.target)
        return 0

    if args.command == "ingest":
        from listenlake.sources.topic import read_landing_text, read_topic, read_topic_archive
        from listenlake.streaming.ingest import run_until_caught_up, start_ingest
        from listenlake.streaming.quarantine import start_quarantine
        from listenlake.streaming.sessions import follow_sessions

        if args.servers:
            if not args.topic:
                parser.error("--servers needs --topic")
            records = read_topic(spark, args.servers, args.topic, args.max_offsets, args.min_partitions)
        elif args.archive:
            records = read_topic_archive(spark, args.archive, args.max_files)
        else:
            records = read_landing_text(spark, args.landing, args.max_files)
        trigger = {"availableNow": True} if args.backfill else None
        beside = [
            start(records, folder, f"{args.checkpoint.rstrip('/')}-{name}", trigger)
            for name, folder, start in (("sessions", args.sessions, follow_sessions), ("quarantine", args.quarantine, start_quarantine))
            if folder
        ]
        if args.backfill:
            run_until_caught_up(records, args.lake, args.checkpoint, console=args.console)
            for query in beside:
                query.awaitTermination()
        else:
            start_ingest(records, args.lake, args.checkpoint, console=args.console)
            spark.streams.awaitAnyTermination()
        return 0

    from listenlake.plans.batch import BLOCKING, BatchConfig, run_batch

    config = BatchConfig(lake=args.lake, output=args.output, now=_parse_time(args.now), listing=args.listing,
                         root=args.root, db=args.db)
    rows = run_batch(spark, config).collect()
    for row in rows:
        observed = "unreadable" if row.observed is None else row.observed
        print(f"{row.step:2d} {row.check:24s} {observed:>12} {'ok' if row.passed else 'FAILED'}")
    failed = rows[-1].check != "recommendations_output" or any(not r.passed and r.check in BLOCKING for r in rows)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
