"""The analytics job: per-window leader, hit and message records from the broker stream.

It follows the channels of one directory snapshot (at most 11 topics),
matches each message against the lexicon, and for every sampling window
publishes the leading channel on the hosting topic and each channel's hit
and message counts on its results topic.  Records are written into one
folder per topic (``records/topic=<name>/batch_id=<id>``); unusable broker
records are set aside and counted by a companion query; a preview of each
completed window is printed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import directory as dr
from chatpulse.sources import tables
from chatpulse.sources import topics as topics_mod
from chatpulse.streaming import jobs


def subscribed_topics(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> list[str]:
    """The topics one snapshot follows; at most 11 names, so they fit in the plan."""
    snaps = dr.chosen(tables.directory_snapshots(spark, data_dir), snapshot_id)
    subs = dr.subscriptions(dr.slots(dr.parsed(snaps)))
    rows = subs.select("topic").limit(dr.SUBSCRIPTION_SLOTS + 1).collect()
    if len(rows) > dr.SUBSCRIPTION_SLOTS:
        raise ValueError("a subscription holds at most 11 topics")
    return sorted(r.topic for r in rows)


def run_analytics(spark: SparkSession, source, terms: Sequence[str], topics: Sequence[str],
                  out_dir: str, checkpoint: str, *, delay: str,
                  trigger: dict | None = None, preview: bool = True, quarantine: bool = True,
                  kafka_servers: str | None = None, max_files_per_trigger: int | None = None) -> jobs.WindowedRun:
    """Run (or resume) the analytics job over ``source``: a folder of broker files or a
    streaming DataFrame of broker records (for example ``sources.broker_kafka``).

    With ``kafka_servers``, each micro-batch's records are also produced to
    the Kafka topic named in their ``topic`` column.  Kafka records carry no
    window id, so a micro-batch replayed after a failure is produced again
    (at least once); the topic folders stay exactly once.
    """
    def on_batch(batch, batch_id):
        if preview:
            jobs.print_preview(batch, batch_id)
        if kafka_servers:
            topics_mod.kafka_writer(jobs.records_of(batch), kafka_servers).save()

    # Both queries run side by side, so that records are set aside on a live trigger too.
    aside = jobs.start_rejects(spark, source, f"{out_dir}/rejects", f"{checkpoint}-rejects", delay=delay,
                               trigger=trigger, max_files_per_trigger=max_files_per_trigger) if quarantine else None
    run = jobs.run_windowed(spark, source, terms, out_dir, checkpoint,
                            {"records": (jobs.records_of, ["topic"])}, topics=topics, delay=delay,
                            trigger=trigger, on_batch=on_batch, max_files_per_trigger=max_files_per_trigger)
    if aside is not None:
        jobs.wait(aside)
    return run


def analytics_records(spark: SparkSession, run: jobs.WindowedRun) -> DataFrame:
    """Everything the job has published so far."""
    return jobs.read_records(spark, run.path("records"))
