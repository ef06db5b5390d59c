"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pandas as pd
import pytest

from paysieve.cli import build_parser, discover_jobs, main


def test_every_job_takes_spark_session_and_is_documented():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    help_text = build_parser().format_help()
    for name, job in discover_jobs().items():
        assert next(iter(inspect.signature(job).parameters)) == "spark"
        assert name in help_text
        assert f"`{name}`" in readme


def test_cli_publishes_result_when_job_writes_no_output(
    spark, awkward_dir, tmp_path, capsys
):
    main(["class_balance", awkward_dir, str(tmp_path)])
    assert pd.read_parquet(tmp_path / "v000001" / "result").n_payments.tolist() == [300]
    assert "fraud_percent" in capsys.readouterr().out


def test_job_output_dir_can_be_passed_to_downstream_job(spark, awkward_dir, tmp_path):
    dictionary_dir = f"{tmp_path}/flows"
    encode_args = [
        "encode_batch_flows",
        awkward_dir,
        f"{tmp_path}/out",
        "--dictionary-dir",
        dictionary_dir,
    ]
    with pytest.raises(SystemExit, match="No flow dictionary"):
        main(encode_args)
    main(["fit_flow_dictionary", awkward_dir, dictionary_dir, "--show", "0"])
    main(encode_args)
    assert (
        pd.read_parquet(tmp_path / "out" / "v000002" / "result").flow_code == -1
    ).sum() == 2
