"""Command-line entry points (``python -m swipeguard`` or ``spark-submit swipeguard/__main__.py``).

    python -m swipeguard screen --messages M --accounts A --ledger L --store S
    python -m swipeguard load-customers --lines C --accounts A --ledger L --store S
    python -m swipeguard load-customers --folder F --accounts A --ledger L --store S
    python -m swipeguard stream --topic T --format kafka --accounts A --ledger L --out O \
        --option kafka.bootstrap.servers=host:9092

Batch commands print one line of counts; the stream runs until stopped. The
master comes from the submit environment unless ``--master`` is given.
"""

from __future__ import annotations

import argparse
import json
import sys

from swipeguard.session import build_session


def _options(pairs):
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="swipeguard")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    screen = sub.add_parser("screen", help="screen a topic dump and commit ledger rows and accounts")
    screen.add_argument("--messages", required=True)
    screen.add_argument("--accounts", required=True)
    screen.add_argument("--ledger", required=True)
    screen.add_argument("--store", required=True)

    load = sub.add_parser("load-customers", help="load a customer file into the customer and account tables")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="a Parquet table of customer lines")
    source.add_argument("--folder", help="a folder of raw JSON-lines files")
    load.add_argument("--accounts", required=True)
    load.add_argument("--ledger", required=True)
    load.add_argument("--store", required=True)

    stream = sub.add_parser("stream", help="screen the topic continuously")
    stream.add_argument("--topic", required=True)
    stream.add_argument("--format", default="kafka")
    stream.add_argument("--accounts", required=True)
    stream.add_argument("--ledger", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--trigger-seconds", type=int, default=1)
    stream.add_argument("--option", action="append", help="source option key=value")

    args = parser.parse_args(argv)
    spark = build_session("swipeguard-" + args.command, master=args.master)

    from swipeguard.plans import jobs

    if args.command == "screen":
        store = jobs.open_store(spark, args.store, args.accounts, args.ledger)
        report = jobs.screen_messages(spark, spark.read.parquet(args.messages), store)
        print(json.dumps({"version": report.version, "valid": report.valid, "rejected": report.rejected,
                          "screened": report.written}))
    elif args.command == "load-customers":
        store = jobs.open_store(spark, args.store, args.accounts, args.ledger)
        report = (jobs.load_customer_folder(spark, args.folder, store) if args.folder
                  else jobs.load_customer_file(spark, spark.read.parquet(args.lines), store))
        print(json.dumps({"version": report.version, "valid_lines": report.valid,
                          "rejected_lines": report.rejected, "inserted": report.written}))
    else:
        from swipeguard.streaming import screening

        _, queries = screening.start_screening(
            spark, args.topic, spark.read.parquet(args.accounts), spark.read.parquet(args.ledger), args.out,
            fmt=args.format, trigger_seconds=args.trigger_seconds, topic_options=_options(args.option))
        spark.streams.awaitAnyTermination()
        for q in queries:
            q.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
