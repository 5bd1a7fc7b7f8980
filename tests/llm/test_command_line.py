"""Tests for running corpus jobs from the command line."""

import runpy

from tests.helpers import collect_rows


def test_cli_passes_options_to_job(spark, sample_book, tmp_path, monkeypatch):
    options = [
        "--data-dir",
        sample_book,
        "--out-dir",
        f"{tmp_path}/shards",
        "--shards",
        "2",
    ]
    monkeypatch.setattr("sys.argv", ["loanbook.llm", "shuffled_shards", *options])
    monkeypatch.setattr("loanbook.cli.build_session", lambda master: spark)
    runpy.run_module("loanbook.llm", run_name="__main__")
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert dict(collect_rows(shards_df.groupBy("shard").count())) == {0: 500, 1: 500}
