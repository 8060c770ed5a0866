"""Every job with an expected-result statement returns the same rows as DuckDB running it."""

import os

import pytest

from feedkeeper.plans import collection, raw, replay, streams, timestamps, topics, tracker
from helpers import assert_same, duck_for, duck_rows, spark_rows

CASES = {
    "collection_scan": (collection.collection_scan, collection.COLLECTION_SCAN_SQL),
    "preview": (collection.preview, collection.PREVIEW_SQL),
    "field_list": (collection.field_list, collection.FIELD_LIST_SQL),
    "doc_to_json": (collection.doc_to_json, collection.DOC_TO_JSON_SQL),
    "snapshot_union": (collection.snapshot_union, collection.SNAPSHOT_UNION_SQL),
    "current_collection": (collection.current_collection, collection.CURRENT_COLLECTION_SQL),
    "changed_since_snapshot": (collection.changed_since_snapshot, collection.CHANGED_SINCE_SNAPSHOT_SQL),
    "snapshot_feed_overlap": (collection.snapshot_feed_overlap, collection.SNAPSHOT_FEED_OVERLAP_SQL),
    "topic_filter": (collection.topic_filter, collection.TOPIC_FILTER_SQL),
    "topic_page": (collection.topic_page, collection.TOPIC_PAGE_SQL),
    "topic_page_all": (collection.topic_page_all, collection.TOPIC_PAGE_ALL_SQL),
    "latest_per_key": (collection.latest_per_key_job, collection.LATEST_PER_KEY_SQL),
    "tracker_rows": (tracker.tracker_rows, tracker.TRACKER_ROWS_SQL),
    "tracker_upsert": (tracker.tracker_upsert, tracker.TRACKER_UPSERT_SQL),
    "tracker_compact": (tracker.tracker_compact, tracker.TRACKER_COMPACT_SQL),
    "tracker_merge_feed": (tracker.tracker_merge_feed, tracker.TRACKER_MERGE_FEED_SQL),
    "tracker_changes": (tracker.tracker_changes, tracker.TRACKER_CHANGES_SQL),
    "stale_upserts": (tracker.stale_upserts, tracker.STALE_UPSERTS_SQL),
    "tracker_lookup": (tracker.tracker_lookup, tracker.TRACKER_LOOKUP_SQL),
    "tracker_range_replay": (tracker.tracker_range_replay, tracker.TRACKER_RANGE_REPLAY_SQL),
    "tracker_bad_keys": (tracker.tracker_bad_keys, tracker.TRACKER_BAD_KEYS_SQL),
    "tracker_bootstrap": (tracker.tracker_bootstrap, tracker.TRACKER_BOOTSTRAP_SQL),
    "tracker_by_doc_id": (tracker.tracker_by_doc_id, tracker.TRACKER_BY_DOC_ID_SQL),
    "json_to_table": (tracker.json_to_table, tracker.JSON_TO_TABLE_SQL),
    "shadowed_documents": (tracker.shadowed_documents, tracker.SHADOWED_DOCUMENTS_SQL),
    "key_collisions": (tracker.key_collisions, tracker.KEY_COLLISIONS_SQL),
    "replay_lookup": (replay.replay_lookup, replay.REPLAY_LOOKUP_SQL),
    "replay_pending": (replay.replay_pending, replay.REPLAY_PENDING_SQL),
    "replay_pending_null_unset": (replay.replay_pending_null_unset, replay.REPLAY_PENDING_NULL_UNSET_SQL),
    "replay_pending_daily": (replay.replay_pending_daily, replay.REPLAY_PENDING_DAILY_SQL),
    "replay_flag_profile": (replay.replay_flag_profile, replay.REPLAY_FLAG_PROFILE_SQL),
    "replay_payload_fields": (replay.replay_payload_fields, replay.REPLAY_PAYLOAD_FIELDS_SQL),
    "format_timestamp": (replay.format_timestamp, replay.FORMAT_TIMESTAMP_SQL),
    "parse_timestamp": (timestamps.parse_timestamp, timestamps.PARSE_TIMESTAMP_SQL),
    "timestamp_normalize": (timestamps.timestamp_normalize, timestamps.TIMESTAMP_NORMALIZE_SQL),
    "timestamp_format_profile": (timestamps.timestamp_format_profile, timestamps.TIMESTAMP_FORMAT_PROFILE_SQL),
    "key_spelling_variants": (timestamps.key_spelling_variants, timestamps.KEY_SPELLING_VARIANTS_SQL),
    "late_arrivals": (timestamps.late_arrivals, timestamps.LATE_ARRIVALS_SQL),
    "extract_key": (raw.extract_key, raw.EXTRACT_KEY_SQL),
    "reject_records": (raw.reject_records, raw.REJECT_RECORDS_SQL),
    "raw_payload_flatten": (raw.raw_payload_flatten, raw.RAW_PAYLOAD_FLATTEN_SQL),
    "topic_fanout": (topics.topic_fanout, topics.TOPIC_FANOUT_SQL),
    "topic_backlog": (topics.topic_backlog, topics.TOPIC_BACKLOG_SQL),
    "checkpoint_advance": (topics.checkpoint_advance, topics.CHECKPOINT_ADVANCE_SQL),
    "topic_config_check": (topics.topic_config_check, topics.TOPIC_CONFIG_CHECK_SQL),
    "checkpoint_orphans": (topics.checkpoint_orphans, topics.CHECKPOINT_ORPHANS_SQL),
    "redelivered_documents": (topics.redelivered_documents, topics.REDELIVERED_DOCUMENTS_SQL),
    "topic_subscribe": (streams.topic_subscribe, streams.TOPIC_SUBSCRIBE_SQL),
    "topic_checkpoint": (streams.topic_checkpoint, streams.TOPIC_CHECKPOINT_SQL),
    "topic_poll": (streams.topic_poll, streams.TOPIC_POLL_SQL),
    "topic_restart": (streams.topic_restart, streams.TOPIC_RESTART_SQL),
    "topic_console": (streams.topic_console, streams.TOPIC_CONSOLE_SQL),
    "ingest_topic": (streams.ingest_topic, streams.INGEST_TOPIC_SQL),
    "ingest_raw_topic": (streams.ingest_raw_topic, streams.INGEST_RAW_TOPIC_SQL),
    "reject_summary": (streams.reject_summary, streams.REJECT_SUMMARY_SQL),
    "collection_mirror": (streams.collection_mirror, streams.COLLECTION_MIRROR_SQL),
    "replay_backlog_by_service": (replay.replay_backlog_by_service, replay.REPLAY_BACKLOG_BY_SERVICE_SQL),
    "reject_rate_by_service": (raw.reject_rate_by_service, raw.REJECT_RATE_BY_SERVICE_SQL),
    "hot_keys": (tracker.hot_keys, tracker.HOT_KEYS_SQL),
    "document_history": (collection.document_history, collection.DOCUMENT_HISTORY_SQL),
    "tracker_outdated_entries": (tracker.tracker_outdated_entries, tracker.TRACKER_OUTDATED_ENTRIES_SQL),
    "topic_losses": (topics.topic_losses, topics.TOPIC_LOSSES_SQL),
    "topic_lag": (topics.topic_lag, topics.TOPIC_LAG_SQL),
    "ingest_catch_up": (streams.ingest_catch_up, streams.INGEST_CATCH_UP_SQL),
    "log_volume_hourly": (streams.log_volume_hourly, streams.LOG_VOLUME_HOURLY_SQL),
    "live_document_counts": (streams.live_document_counts, streams.LIVE_DOCUMENT_COUNTS_SQL),
    "replay_documents": (replay.replay_documents, replay.REPLAY_DOCUMENTS_SQL),
    "position_ranges": (topics.position_ranges, topics.POSITION_RANGES_SQL),
    "mirror_reconcile": (topics.mirror_reconcile, topics.MIRROR_RECONCILE_SQL),
    "topic_dispatch": (topics.topic_dispatch, topics.TOPIC_DISPATCH_SQL),
    "reject_retry": (streams.reject_retry, streams.REJECT_RETRY_SQL),
    "tracker_erase": (tracker.tracker_erase, tracker.TRACKER_ERASE_SQL),
    "replay_run": (replay.replay_run, replay.REPLAY_RUN_SQL),
    "silent_sources": (collection.silent_sources, collection.SILENT_SOURCES_SQL),
    "archive_log_files": (collection.archive_log_files, collection.ARCHIVE_LOG_FILES_SQL),
}

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    df = job(spark, path)
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == expected_cols
    assert_same(spark_rows(df), duck_rows(con, sql))


def test_approx_distinct_keys_within_five_percent(spark, folder):
    path, con = folder
    ours = {r["topic_id"]: r["approx_keys"] for r in topics.approx_distinct_keys(spark, path).collect()}
    exact = dict(con.execute(topics.APPROX_DISTINCT_KEYS_EXACT_SQL).fetchall())
    assert set(ours) == set(exact)
    for topic_id, n in exact.items():
        if n == 0:
            assert ours[topic_id] == 0
        else:
            assert abs(ours[topic_id] - n) <= 0.05 * n, (topic_id, ours[topic_id], n)
