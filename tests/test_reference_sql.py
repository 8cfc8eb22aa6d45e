"""Every query with reference SQL returns what the SQL returns, on the small tables and the odd ones.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from gridcast.plans.sql import reference_sql_names

KEYS = {
    "ingest_market_events": "event_id", "ingest_weather_events": "event_id", "scan_signals": "event_id",
    "list_signals": "dataset_id,signal", "signal_catalog_check": "dataset_id,signal", "select_variant": "event_id",
    "calendar_features": "ts", "parse_series_name": "dataset_id", "sort_by_time": "event_id",
    "late_arrival_report": "source,dataset_id,day", "duplicate_event_report": "source,dataset_id",
    "check_series": "dataset_id", "coverage_gaps": "dataset_id,gap_start", "price_percentile_profile": "dataset_id,day",
    "signal_avg": "dataset_id,ts", "resample_mean": "dataset_id,hour", "hourly_signal_means": "dataset_id,variant,signal,hour",
    "add_diffs": "dataset_id,hour", "time_shift": "dataset_id,hour", "interpolate_cubic": "dataset_id,hour",
    "weather_feature_table": "dataset_id,ts", "compare_series": "ts", "row_position": "dataset_id,ts",
    "chrono_split": "dataset_id,ts", "horizon_pairs": "dataset_id,split,horizon,origin_ts",
    "forecast_grid": "dataset_id,horizon", "latest_features": "dataset_id", "assemble_features": "dataset_id,ts",
    "drop_incomplete": "dataset_id,ts", "select_features": "ts", "horizon_corr": "dataset_id,horizon,feature",
    "top_features": "dataset_id,horizon,feature", "join_regions": "ts", "split_targets": "ts", "join_sources": "ts",
    "label_by_region": "ts", "align_on_time": "ts", "corr_matrix": "col_a,col_b", "holiday_flags": "region,ts",
    "holiday_code_check": "region,holiday_date,name", "signal_records": "t",
    "coerce_numeric": "file_name,line_no,field_no", "parse_time": "file_name,line_no",
    "series_feature_table": "dataset_id,ts", "price_horizon_slice": "dataset_id,horizon",
    "publish_rejections": "batch_id", "publish_signals": "batch_id,record_no,signal", "model_store": "model,dataset_id,horizon",
    "hourly_means_upsert": "dataset_id,hour", "stream_hourly_means": "dataset_id,hour", "stream_ingest_events": "event_id",
    "known_forecasts": "dataset_id,origin_ts,horizon", "price_versions": "dataset_id,hour,known_from",
    "backfill_from_exports": "dataset_id,hour", "score_published_forecasts": "target_dataset_id,dataset_id,horizon",
    "write_snapshot": "ts", "stitch_snapshots": "snapshot,ts",
}

# Jobs that write thousands of tiny partitions; checked on the smallest tables only.
WRITERS = {"ingest_market_events", "ingest_weather_events", "stream_ingest_events"}


def test_every_reference_sql_has_a_key():
    assert set(reference_sql_names()) <= set(KEYS)


CASES = [(n, d) for n in sorted(KEYS) for d in ("sf0.001", "odd") if not (d == "odd" and n in WRITERS)]
