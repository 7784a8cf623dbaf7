"""Tests for the CLI commands, from raw export ingestion to streaming jobs."""

import re
from pathlib import Path

import pytest

from clickstrata.cli import main, named_queries
from tests.builders import at


def test_missing_source_is_usage_error(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["bronze"])
    assert exc_info.value.code == 2
    assert "usage: clickstrata bronze" in capsys.readouterr().err


def test_streaming_job_rejects_option_of_another_job(spark, tmp_path):
    with pytest.raises(SystemExit, match="no setting gap_seconds"):
        main(
            [
                "stream",
                "top-brands",
                str(tmp_path),
                str(tmp_path),
                "--gap-seconds",
                "5",
            ],
            spark,
        )


def test_named_query_writes_to_output_directory(spark, sample_dir, tmp_path):
    main(["query", "peak_hours", sample_dir, "--output", f"{tmp_path}/peaks"], spark)
    assert spark.read.parquet(f"{tmp_path}/peaks").count() == 5


def test_documented_queries_match_named_queries():
    queries_doc = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert (
        set(re.findall(r"^- `(\w+)`", queries_doc, re.MULTILINE))
        == named_queries().keys()
    )
