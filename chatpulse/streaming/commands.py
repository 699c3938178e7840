"""The live jobs from the shell: ``python -m chatpulse ingest | analytics | promotion``.

Each runs until it is stopped, or with ``--once`` until it has read what is
there, and resumes from ``--checkpoint``.  They hand records on through folders,
or through Kafka topics where ``--kafka`` names the servers.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.directory import followed_channels
from chatpulse.plans.context import ChatHistory
from chatpulse.plans.records import DEFAULT_HOME
from chatpulse.session import build_session
from chatpulse.sources import tables
from chatpulse.streaming import chain
from chatpulse.streaming.jobs import wait
from chatpulse.streaming.sources import chat_files

log = logging.getLogger(__name__)


def _shards(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    return followed_channels(tables.directory_snapshots(spark, args.data), args.snapshot_id)


def ingest(spark: SparkSession, args: argparse.Namespace, trigger: dict) -> StreamingQuery:
    return chain.start_ingest(chat_files(spark, args.chat), _shards(spark, args), args.topics, args.checkpoint,
                              trigger, args.kafka)


def analytics(spark: SparkSession, args: argparse.Namespace, trigger: dict) -> StreamingQuery:
    terms = ChatHistory(spark, args.data).terms
    if args.kafka:
        return chain.start_analytics_on_kafka(spark, args.kafka, list(_shards(spark, args)), terms, args.checkpoint,
                                              delay=args.delay, trigger=trigger)
    return chain.start_analytics(spark, args.topics, terms, args.records, args.checkpoint, delay=args.delay,
                                 trigger=trigger)


def promotion(spark: SparkSession, args: argparse.Namespace, trigger: dict) -> StreamingQuery:
    leaders = (chain.leaders_from_kafka(spark, args.kafka) if args.kafka
               else chain.leaders_from_folders(spark, args.records))
    return chain.start_promotion(leaders, args.commands, args.checkpoint, args.home, trigger)


JOBS: dict[str, Callable[[SparkSession, argparse.Namespace, dict], StreamingQuery]] = {
    "ingest": ingest, "analytics": analytics, "promotion": promotion}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="python -m chatpulse", description=__doc__.splitlines()[0])
    jobs = top.add_subparsers(dest="job", required=True)
    one = {name: jobs.add_parser(name) for name in JOBS}
    for command in one.values():
        command.add_argument("--checkpoint", required=True, help="folder with this job's progress")
        command.add_argument("--kafka", metavar="SERVERS", help="hand records on through Kafka topics")
        command.add_argument("--once", action="store_true", help="stop after what has arrived so far")
        command.add_argument("--interval", default="1 second", help="time between micro-batches")
    for name in ("ingest", "analytics"):
        one[name].add_argument("--data", required=True, help="folder with the stored directory and lexicon")
        one[name].add_argument("--snapshot-id", type=int, help="directory snapshot that names the channels")
        one[name].add_argument("--topics", help="folder of the channels' topics")
    for name in ("analytics", "promotion"):
        one[name].add_argument("--records", help="folder of the result and leader topics")
    one["ingest"].add_argument("--chat", required=True, help="folder where captured chat arrives")
    one["analytics"].add_argument("--delay", default="10 minutes", help="how late a record may come and still count")
    one["promotion"].add_argument("--commands", required=True, help="folder for the host commands")
    one["promotion"].add_argument("--home", default=DEFAULT_HOME, help="channel that hosts the leaders")
    return top


# Folders that a job needs unless it uses Kafka.
FOLDERS = {"ingest": ("topics",), "analytics": ("topics", "records"), "promotion": ("records",)}


def main(argv: list[str]) -> int:
    args = parser().parse_args(argv)
    missing = [f"--{name}" for name in FOLDERS[args.job] if not args.kafka and not getattr(args, name)]
    if missing:
        parser().error(f"{args.job} needs {' and '.join(missing)}, or --kafka")
    spark = build_session(f"chatpulse-{args.job}")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    wait(JOBS[args.job](spark, args, trigger))
    if args.job == "ingest" and not args.kafka:
        log.warning("%d messages without a text set aside so far", chain.set_aside_rows(spark, args.topics))
    return 0
