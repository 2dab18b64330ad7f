"""The command-line runner runs a job by name over a folder of raw tables."""

from __future__ import annotations

import tempfile

from seriesmart.__main__ import main


def test_runner_counts_shows_and_writes(spark, tiny_dir, capsys):
    assert main(["report_overview", tiny_dir]) == 0
    assert capsys.readouterr().out.strip().splitlines()[-1] == "1"
    assert main(["group_counts", tiny_dir, "--show", "3"]) == 0
    assert "source_file" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="seriesmart-cli-") + "/result"
    assert main(["distinct_members", tiny_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
