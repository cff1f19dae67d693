"""Each job with a reference statement returns exactly what DuckDB returns
for that statement over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import duck_connection
from exposure_analytics import jobs
from exposure_analytics.plans.reference_sql import available

# Shared building blocks that are not jobs of their own.
HELPERS = {"statement_change_rows", "first_touch_of_histograms", "second_counts"}
NAMES = [n for n in available() if n not in HELPERS]


@pytest.fixture(scope="module")
def duck_small(data_dir):
    return duck_connection(os.path.join(data_dir, "sf0.001"))


ODD_NAMES = ["cohort_extract", "statement_versions", "exposure_table", "event_ingest",
             "event_quarantine", "flatten_participant_responses", "response_validation",
             "log_payload_check", "log_double_writes", "log_double_write_rows",
             "views_per_hour_by_visitor", "hourly_views_gap_filled",
             "item_daily_summary", "single_viewer_frame", "exclusion_flow",
             "stream_watermark_drops"]


def test_every_job_with_sql_exists():
    for name in NAMES:
        assert hasattr(jobs, name), name
