"""Every query with reference SQL returns exactly the rows DuckDB computes from the tables."""

import pytest

import oracle
from conftest import sf_dir
from adtrail.plans import batch_jobs, keyed_jobs, records, reports, searches, tokens
from adtrail.streaming import jobs as streams

BATCH = {
    "scan_text_logs": (records.scan_text_logs, records.SCAN_TEXT_LOGS_SQL),
    "split_fields": (records.split_fields, records.SPLIT_FIELDS_SQL),
    "classify_records": (records.classify_records, records.CLASSIFY_RECORDS_SQL),
    "reject_malformed": (records.reject_malformed, records.REJECT_MALFORMED_SQL),
    "json_ad_fields": (records.json_ad_fields, records.JSON_AD_FIELDS_SQL),
    "json_array_size": (records.json_array_size, records.JSON_ARRAY_SIZE_SQL),
    "explode_ad_list": (records.explode_ad_list, records.EXPLODE_AD_LIST_SQL),
    "key_by_slot": (records.key_by_slot, records.KEY_BY_SLOT_SQL),
    "key_by_item": (records.key_by_item, records.KEY_BY_ITEM_SQL),
    "encode_detail_line": (records.encode_detail_line, records.ENCODE_DETAIL_LINE_SQL),
    "split_payload_lines": (records.split_payload_lines, records.SPLIT_PAYLOAD_LINES_SQL),
    "union_streams": (records.union_streams, records.UNION_STREAMS_SQL),
    "batch_attribution_job": (batch_jobs.batch_attribution_job, batch_jobs.BATCH_ATTRIBUTION_SQL),
    "attribute_by_slot": (batch_jobs.attribute_by_slot, batch_jobs.ATTRIBUTE_BY_SLOT_SQL),
    "attribute_by_item": (batch_jobs.attribute_by_item, batch_jobs.ATTRIBUTE_BY_ITEM_SQL),
    "attribute_two_feeds": (batch_jobs.attribute_two_feeds, batch_jobs.ATTRIBUTE_TWO_FEEDS_SQL),
    "drop_orphan_clicks": (keyed_jobs.drop_orphan_clicks, keyed_jobs.DROP_ORPHAN_CLICKS_SQL),
    "pick_one_per_key": (keyed_jobs.pick_one_per_key, keyed_jobs.PICK_ONE_PER_KEY_SQL),
    "collect_by_key": (keyed_jobs.collect_by_key, keyed_jobs.COLLECT_BY_KEY_SQL),
    "merge_lists_by_key": (keyed_jobs.merge_lists_by_key, keyed_jobs.MERGE_LISTS_BY_KEY_SQL),
    "flatten_lists": (keyed_jobs.flatten_lists, keyed_jobs.FLATTEN_LISTS_SQL),
    "integer_mean_by_key": (keyed_jobs.integer_mean_by_key, keyed_jobs.INTEGER_MEAN_BY_KEY_SQL),
    "filter_project": (keyed_jobs.filter_project, keyed_jobs.FILTER_PROJECT_SQL),
    "combine_by_key": (keyed_jobs.combine_by_key, keyed_jobs.COMBINE_BY_KEY_SQL),
    "concat_by_key": (tokens.concat_by_key, tokens.CONCAT_BY_KEY_SQL),
    "tag_tokens": (tokens.tag_tokens, tokens.TAG_TOKENS_SQL),
    "key_by_event_time": (reports.key_by_event_time, reports.KEY_BY_EVENT_TIME_SQL),
    "event_time_bounds": (reports.event_time_bounds, reports.EVENT_TIME_BOUNDS_SQL),
    "head_cutoff": (reports.head_cutoff, reports.HEAD_CUTOFF_SQL),
    "head_slice": (reports.head_slice, reports.HEAD_SLICE_SQL),
    "filter_time_range": (reports.filter_time_range, reports.FILTER_TIME_RANGE_SQL),
    "filter_clicked": (reports.filter_clicked, reports.FILTER_CLICKED_SQL),
    "impression_click_counts": (reports.impression_click_counts, reports.IMPRESSION_CLICK_COUNTS_SQL),
    "ctr_by_ad": (reports.ctr_by_ad, reports.CTR_BY_AD_SQL),
    "ctr_by_advertiser": (reports.ctr_by_advertiser, reports.CTR_BY_ADVERTISER_SQL),
    "ctr_by_position": (reports.ctr_by_position, reports.CTR_BY_POSITION_SQL),
    "clicked_spend_by_advertiser": (reports.clicked_spend_by_advertiser, reports.CLICKED_SPEND_BY_ADVERTISER_SQL),
    "top_clicked_ads": (reports.top_clicked_ads, reports.TOP_CLICKED_ADS_SQL),
    "click_delay_profile": (reports.click_delay_profile, reports.CLICK_DELAY_PROFILE_SQL),
    "repeated_click_report": (reports.repeated_click_report, reports.REPEATED_CLICK_REPORT_SQL),
    "orphan_click_rate_by_hour": (reports.orphan_click_rate_by_hour, reports.ORPHAN_CLICK_RATE_BY_HOUR_SQL),
    "hourly_traffic": (reports.hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    "malformed_by_reason": (reports.malformed_by_reason, reports.MALFORMED_BY_REASON_SQL),
    "hot_key_report": (reports.hot_key_report, reports.HOT_KEY_REPORT_SQL),
    "ads_per_search_histogram": (reports.ads_per_search_histogram, reports.ADS_PER_SEARCH_HISTOGRAM_SQL),
    "late_search_report": (reports.late_search_report, reports.LATE_SEARCH_REPORT_SQL),
    "sid_collision_report": (reports.sid_collision_report, reports.SID_COLLISION_REPORT_SQL),
    "window_click_loss": (reports.window_click_loss, reports.WINDOW_CLICK_LOSS_SQL),
    "attribution_delay_by_advertiser": (reports.attribution_delay_by_advertiser, reports.ATTRIBUTION_DELAY_SQL),
    "shared_sid_attribution_job": (searches.shared_sid_attribution_job, searches.SHARED_SID_ATTRIBUTION_SQL),
    "search_demand_report": (searches.search_demand_report, searches.SEARCH_DEMAND_SQL),
    "auction_overlap_report": (searches.auction_overlap_report, searches.AUCTION_OVERLAP_SQL),
}

STREAMS = {
    "source_kafka_topics": (streams.source_kafka_topics, streams.SOURCE_KAFKA_TOPICS_SQL),
    "tumbling_attribution_job": (streams.tumbling_attribution_job, streams.TUMBLING_ATTRIBUTION_JOB_SQL),
    "sink_text_batches": (streams.sink_text_batches, streams.SINK_TEXT_BATCHES_SQL),
    "batch_label": (streams.batch_label, streams.BATCH_LABEL_SQL),
    "sink_kafka": (streams.sink_kafka, streams.SINK_KAFKA_SQL),
    "stream_checkpoint_resume": (streams.stream_checkpoint_resume, streams.STREAM_CHECKPOINT_RESUME_SQL),
    "tumbling_slice_job": (streams.tumbling_slice_job, streams.TUMBLING_SLICE_JOB_SQL),
    "sink_keyed_text": (streams.sink_keyed_text, streams.SINK_KEYED_TEXT_SQL),
    "sliding_slice_job": (streams.sliding_slice_job, streams.SLIDING_SLICE_JOB_SQL),
    "stream_head_slice": (streams.stream_head_slice, streams.STREAM_HEAD_SLICE_SQL),
    "stream_attribute_once": (streams.stream_attribute_once, streams.STREAM_ATTRIBUTE_ONCE_SQL),
    "click_only_stream": (streams.click_only_stream, streams.CLICK_ONLY_STREAM_SQL),
    "stream_clicks_per_window": (streams.stream_clicks_per_window, streams.STREAM_CLICKS_PER_WINDOW_SQL),
    "stream_dedup_clicks": (streams.stream_dedup_clicks, streams.STREAM_DEDUP_CLICKS_SQL),
    "stream_malformed_quarantine": (streams.stream_malformed_quarantine, streams.STREAM_MALFORMED_QUARANTINE_SQL),
    "stream_advertiser_ctr": (streams.stream_advertiser_ctr, streams.STREAM_ADVERTISER_CTR_SQL),
    "stream_late_record_report": (streams.stream_late_record_report, streams.STREAM_LATE_RECORD_REPORT_SQL),
    "source_line_stream": (streams.source_line_stream, streams.SOURCE_LINE_STREAM_SQL),
    "stream_tumbling_attribution": (streams.stream_tumbling_attribution, streams.STREAM_TUMBLING_ATTRIBUTION_SQL),
    "stream_sliding_attribution": (streams.stream_sliding_attribution, streams.STREAM_SLIDING_ATTRIBUTION_SQL),
    "token_window_job": (streams.token_window_job, streams.TOKEN_WINDOW_JOB_SQL),
    "stream_sliding_reduce": (streams.stream_sliding_reduce, streams.STREAM_SLIDING_REDUCE_SQL),
    "stream_window_rows": (streams.stream_window_rows, streams.STREAM_WINDOW_ROWS_SQL),
    "stream_delayed_reduce": (streams.stream_delayed_reduce, streams.STREAM_DELAYED_REDUCE_SQL),
}


def _check(spark, fn, sql, data_dir):
    con = oracle.duck(data_dir)
    only_spark, only_sql, n_spark, n_sql = oracle.diff(fn(spark, data_dir), con, sql)
    assert not only_spark and not only_sql, (n_spark, n_sql, only_spark, only_sql)


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_query_matches_reference_sql(spark, name):
    fn, sql = BATCH[name]
    _check(spark, fn, sql, sf_dir("sf0.01"))


@pytest.mark.parametrize("name", ["batch_attribution_job", "attribute_two_feeds", "reject_malformed", "collect_by_key",
                                  "flatten_lists", "hourly_traffic", "split_payload_lines", "concat_by_key",
                                  "attribution_delay_by_advertiser", "shared_sid_attribution_job", "search_demand_report",
                                  "auction_overlap_report"])
def test_batch_query_matches_reference_sql_on_odd_rows(spark, name):
    fn, sql = BATCH[name]
    _check(spark, fn, sql, sf_dir("odd"))


@pytest.mark.parametrize("name", ["tumbling_attribution_job", "stream_dedup_clicks", "click_only_stream",
                                  "stream_malformed_quarantine"])
def test_stream_job_matches_reference_sql_on_odd_rows(spark, name):
    fn, sql = STREAMS[name]
    _check(spark, fn, sql, sf_dir("odd"))


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_job_matches_reference_sql(spark, name):
    fn, sql = STREAMS[name]
    _check(spark, fn, sql, sf_dir("sf0.01"))
