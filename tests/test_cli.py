"""Tests for the CLI: job discovery, help text and option forwarding."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from gangway.cli import discover_jobs, main
from tests.comparison import to_sorted_tuples


@pytest.mark.usefixtures("spark")
def test_prints_result_when_no_output_dir_is_given(odd_site, capsys):
    main(["booking_funnel", odd_site])
    assert "confirmation.html" in capsys.readouterr().out


def test_forwards_options_to_job_and_writes_result(spark, odd_site, folder):
    timestamps = ["2024-01-15", "2024-02-15T02:00+02:00"]
    main(
        [
            "profiles_as_of",
            odd_site,
            "--output-dir",
            folder.path,
            "--instants",
            *timestamps,
        ]
    )
    result_df = spark.read.parquet(f"{folder.path}/results/profiles_as_of")
    assert set(to_sorted_tuples(result_df, "as_of")) == {
        (datetime(2024, month, 15, tzinfo=UTC),) for month in (1, 2)
    }


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
