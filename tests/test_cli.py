"""Tests for the command-line interface."""

import pytest

from coachline import cli
from coachline.catalog import all_jobs
from coachline.plans.finance import settlements_sql
from tests.support import assert_same_rows, run_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_save_option_writes_result_to_parquet(spark, sample_dir, tmp_path):
    assert cli.main(["settlement_recon", sample_dir, "--save", str(tmp_path)]) == 0
    saved_df = spark.read.parquet(f"{tmp_path}/settlement_recon.parquet")
    assert_same_rows(saved_df, run_sql(settlements_sql.SETTLEMENT_RECON, sample_dir))


def test_accepts_job_parameters_as_options(spark, sample_dir, capsys):
    assert cli.main(["holt_winters_fixed", sample_dir, "--alpha", "0.5"]) == 0
    assert "forecast_date" in capsys.readouterr().out


def test_prints_observed_metrics(spark, awkward_dir, capsys):
    assert cli.main(["fleet_status_predictions", awkward_dir, "--bins", "4"]) == 0
    assert "test_accuracy: 0." in capsys.readouterr().out


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["report_suite", str(tmp_path), "--department", "finance"]) == 1
    assert "finance: missing_table" in capsys.readouterr().err
