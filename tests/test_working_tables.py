"""Tests that reports delete their intermediate tables, which can be as large as their input."""

from pathlib import Path

import pytest

from clickstrata.cli import named_queries
from clickstrata.sources.scratch import checkpoint_root

REPORTS = [
    "brand_spellings",
    "daily_session_metrics",
    "message_delay_report",
    "product_price_history",
    "sales_forecast",
    "user_rfm_scores",
    "weekly_retention_cohorts",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_cleans_up_intermediate_tables(spark, sample_dir, name):
    checkpoint_dir = Path(checkpoint_root(spark))
    existing_markers = set(checkpoint_dir.glob("*/_SUCCESS"))
    named_queries()[name](spark, sample_dir).collect()
    (new_marker,) = set(checkpoint_dir.glob("*/_SUCCESS")) - existing_markers
    assert new_marker.parent.name.startswith("result-")
