"""Tests for the command-line interface."""

import pytest

from loanbook.catalog import JOBS
from loanbook.cli import main


def test_lists_every_job_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {entry[0] for entry in entries if len(entry) == 2} >= set(JOBS)


def test_passes_options_to_job_and_saves_result(
    spark, sample_book, tmp_path, monkeypatch
):
    monkeypatch.setattr("loanbook.cli.build_session", lambda master: spark)
    output_dir = tmp_path / "growth"
    options = ["--as-of", "2022-06-01", "--save", str(output_dir), "--save-as", "csv"]
    main(["yearly_growth", "--data-dir", sample_book, *options])
    (csv_file,) = output_dir.glob("*.csv")
    first_column = [line.split(",")[0] for line in csv_file.read_text().splitlines()]
    assert first_column == ["years", "2020", "2021"]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["best_clients"])
    assert "--data-dir" in capsys.readouterr().err
