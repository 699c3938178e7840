"""Batch queries by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatpulse.plans import (audience, broker, directory, history, ingest, leaders, messages, promotions, records,
                             subscribed, trends, vocabulary, windows)

Query = Callable[[SparkSession, str], DataFrame]

BATCH_QUERIES: dict[str, Query] = {
    fn.__name__: fn for fn in [
        messages.lexicon_terms, messages.normalized_messages, messages.message_tokens,
        messages.message_matches, messages.hit_messages, messages.credited_terms,
        messages.chat_envelopes, messages.sampled_messages, messages.message_dedup,
        messages.term_totals, messages.daily_channel_summary, messages.approx_distinct_senders,
        messages.approx_top_terms, messages.approx_window_volume_quantiles, messages.leader_share,
        windows.channel_hit_counts, windows.channel_message_counts, windows.term_counts,
        windows.term_counts_all, windows.top_channel, windows.top_channel_no_blank,
        windows.top_term_per_channel, windows.top_term_all, windows.channel_hit_rate,
        windows.window_leader_margin, windows.window_top_terms_global,
        windows.channel_activity_tumbling, windows.channel_hit_counts_swapped,
        windows.top_channel_swapped, windows.history_report,
        records.leader_records, records.hit_records, records.message_records, records.window_records,
        records.host_commands, records.result_preview,
        leaders.leader_changes, leaders.leader_streaks,
        broker.decoded_messages, broker.rejected_rows, broker.topic_offset_gaps,
        directory.directory_channels, directory.directory_channels_recursive, directory.directory_rejects,
        directory.subscriptions, directory.channel_shards, directory.subscription_changes,
        directory.directory_rank_history,
        subscribed.subscribed_messages, subscribed.subscribed_top_channel, subscribed.asof_subscribed_hits,
        trends.term_trends, trends.channel_bursts, trends.repeated_texts, trends.top_senders,
        audience.related_channels, audience.chatter_visits, audience.chatter_retention, audience.channel_engagement,
        promotions.promotion_effect, promotions.sampling_accuracy,
        vocabulary.channel_signature_terms, vocabulary.lexicon_candidates,
    ]
}

# Jobs that write their own output folder: f(spark, data_dir, out_dir) -> DataFrame read back.
WRITING_JOBS: dict[str, Callable[..., DataFrame]] = {
    "window_result_records": records.window_result_records,
    "rejected_messages": broker.rejected_messages,
    "routed_messages": ingest.routed_messages,
    "ingest_routing_job": ingest.ingest_routing_job,
    "history_window_report": history.history_window_report,
}
