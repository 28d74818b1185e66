"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from curbflow import cli


def test_help_lists_subcommand_for_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "monthly_market_share" in help_text and all(
        name in help_text for name in cli.discover_jobs()
    )


def test_options_match_job_parameters():
    argv = [
        "stream_rolling_stats",
        "--data-dir",
        "in",
        "--window-rides",
        "50",
        "--live",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.data_dir, options.topic) == ("in", None)
    assert (options.window_rides, options.live) == (50, True)


@pytest.mark.usefixtures("spark")
def test_job_writes_to_output_dir_and_prints_result(small_dir, tmp_path, capsys):
    cli.main(
        ["audit_trip_quality", "--data-dir", small_dir, "--output-dir", str(tmp_path)]
    )
    assert "problem_share" in capsys.readouterr().out
    assert len(list(tmp_path.glob("audit/service=*"))) == 4


@pytest.mark.usefixtures("spark")
def test_save_option_writes_result_to_parquet(small_dir, tmp_path):
    argv = ["top_borough_pairs", "--data-dir", small_dir, "--top", "3"]
    cli.main([*argv, "--save", str(tmp_path / "top")])
    assert pq.read_table(tmp_path / "top")["pair_rank"].to_pylist() == [1, 2, 3]
