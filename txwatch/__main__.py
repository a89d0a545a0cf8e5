"""Command line: run one job over a tables folder and write its result, or monitor a topic.

    python -m txwatch list
    python -m txwatch run all_alerts --tables /data/tables --out /data/out/all_alerts [--format parquet]
    python -m txwatch live --topic /data/topic --work /data/monitor --store /data/alerts
    python -m txwatch live --kafka broker:9092 --work /data/monitor --store /data/alerts --every "10 seconds"

Every job in ``txwatch.jobs`` that takes (spark, tables folder) can be run by
name; with ``--store``, jobs that store alerts keep them in that folder. ``live``
runs until it is stopped, and started again with the same folders it goes on
where it was. The session comes from ``txwatch.session.build_session``; pass Spark
settings with ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from txwatch import jobs
from txwatch.config import TRANSACTION_COLUMNS
from txwatch.session import build_session
from txwatch.sinks.alert_store import ParquetAlertStore
from txwatch.sources.topic import kafka_topic_stream, topic_stream
from txwatch.sinks.topic_table import TopicTable
from txwatch.streaming.go_live import start_state
from txwatch.streaming.monitor import MonitoringJob


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            out[name] = fn
    return out


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the monitoring job over a topic, storing its alerts, until it is stopped (with ``--once``: to the end)."""
    topic, trigger = args.topic, {"availableNow": True} if args.once else {"processingTime": args.every or "0 seconds"}
    if args.kafka:
        # The broker's records get one arrival order on their way into the folder that the job watches.
        topic = f"{args.work}/topic"
        table = TopicTable(spark, topic).create_if_absent()
        capture = (kafka_topic_stream(spark, args.kafka, args.kafka_topic).writeStream.trigger(**trigger)
                   .option("checkpointLocation", f"{args.work}/capture").foreachBatch(lambda batch, _: table.append_new(batch)).start())
        if args.once:
            capture.awaitTermination()
    store = ParquetAlertStore(spark, args.store).create_if_absent()
    positions = start_state(spark, spark.read.parquet(*args.history).select(*TRANSACTION_COLUMNS), store, args.work) if args.history else None
    job = MonitoringJob(spark, args.work, store=store)
    job.start(topic_stream(spark, topic), positions, available_now=args.once, processing_time=args.every).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    run.add_argument("--store", help="folder of the stored alerts, for jobs that store alerts")
    live = sub.add_parser("live", help="monitor a topic and store its alerts")
    source = live.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="topic folder")
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    live.add_argument("--kafka-topic", default="transactions")
    live.add_argument("--work", required=True, help="folder of the job's state and outputs")
    live.add_argument("--store", required=True, help="folder of the stored alerts")
    live.add_argument("--history", nargs="+", help="folders of earlier transactions, whose alerts are stored first")
    live.add_argument("--every", help="time between micro-batches, such as '10 seconds'")
    live.add_argument("--once", action="store_true", help="stop after the records that are there")
    for command in (run, live):
        command.add_argument("--master", default=None)
        command.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.command == "run":
        if args.job not in found:
            parser.error(f"unknown job {args.job!r}; see 'python -m txwatch list'")
        if args.store and "store_path" not in inspect.signature(found[args.job]).parameters:
            parser.error(f"{args.job} does not store alerts")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **{k.replace(".", "__"): v for k, v in conf.items()})
    if args.command == "live":
        monitor(spark, args)
        return 0
    stored = {"store_path": args.store} if args.store else {}
    result = found[args.job](spark, args.tables, **stored)
    result.write.format(args.format).mode(args.mode).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
