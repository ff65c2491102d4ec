"""Registry of jobs that need only a data directory, mapping names to f(spark, data_dir)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtally.maintenance import daily_archive, metric_tables, recount, replay, restate
from logtally.models import bots, clusters, families, forecast, outliers
from logtally.plans import (
    addresses,
    agents,
    archive_audits,
    clients,
    estimates,
    feeds,
    metric_audits,
    networks,
    storage,
    traffic,
)
from logtally.sources import records
from logtally.streaming import (
    activity,
    alerts,
    csv_metrics,
    hourly_table,
    intake,
    json_tables,
    live_tables,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        records.parse_csv_logs,
        records.parse_json_logs,
        csv_metrics.csv_stream_metrics_job,
        csv_metrics.raw_csv_archive,
        csv_metrics.stream_open_windows,
        csv_metrics.minute_counts_by_ip,
        csv_metrics.minute_counts_by_agent,
        csv_metrics.closed_day_counts,
        json_tables.json_stream_tables_job,
        json_tables.five_minute_ip_table,
        json_tables.five_minute_agent_table,
        json_tables.daily_count_table,
        hourly_table.hourly_ip_table_job,
        hourly_table.upsert_hourly_counts,
        intake.unify_mixed_formats,
        intake.quarantine_bad_messages,
        intake.salvage_quarantine,
        activity.stream_dedup_counts,
        activity.stream_hourly_peaks,
        activity.stream_sessions,
        alerts.stream_sliding_ip_alerts,
        alerts.stream_baseline_alerts,
        live_tables.stream_new_ips,
        live_tables.stream_hourly_top_agents,
        live_tables.stream_bot_traffic,
        live_tables.stream_cross_feed_activity,
        live_tables.stream_approx_distinct_ips,
        recount.archive_counts_by_ip,
        recount.archive_counts_by_agent,
        recount.archive_counts_by_day,
        recount.archive_row_count,
        daily_archive.partition_archive_by_day,
        daily_archive.archive_retention,
        restate.restate_late_days,
        replay.replay_archive_job,
        metric_tables.backfill_minute_metrics,
        metric_tables.rollup_minute_metrics,
        storage.compaction_plan,
        storage.storage_cleanup_candidates,
        feeds.offset_gap_audit,
        feeds.resent_message_audit,
        feeds.feed_health_by_hour,
        feeds.watermark_delay_tradeoff,
        metric_audits.infer_metric_schemas,
        metric_audits.metric_folder_consistency,
        archive_audits.canonical_ip_counts,
        archive_audits.archive_zone_audit,
        addresses.ip_traffic_ranking,
        addresses.top_ips_per_day,
        addresses.daily_active_ips,
        addresses.weekly_ip_movers,
        addresses.weekly_ip_cohorts,
        traffic.daily_traffic_trend,
        traffic.local_day_counts,
        traffic.peak_minute_load,
        traffic.traffic_gaps,
        traffic.traffic_anomaly_hours,
        agents.agent_platform_share,
        agents.linked_address_groups,
        networks.subnet_rollup,
        networks.heavy_network_prefixes,
        clients.client_sessions,
        clients.peak_concurrent_visits,
        clients.ip_profiles,
        clients.rate_limit_breaches,
        estimates.approx_distinct_ips,
        estimates.approx_heavy_hitters,
        estimates.approx_rate_quantiles,
        bots.bot_classifier,
        clusters.client_behaviour_clusters,
        forecast.hourly_traffic_forecast,
        families.agent_family_discovery,
        outliers.unusual_client_scores,
    )
}
