"""Tables stored by the values of a column: a refresh rewrites only what changed and reads only what it needs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from seriesmart.plans import indicators
from seriesmart.sources.partitions import refresh_partitions

SCHEMA = "place int, release string, value double, other double"
FIRST = [(1, "a", 1.0, None), (1, "a", 1.0, None), (2, "b=1/x 'y'", None, 2.0), (3, "c", 3.0, 3.0), (4, "日本", None, None)]


def _files(df) -> dict[str, set]:
    rows = df.select("release", F.input_file_name().alias("file")).distinct().collect()
    return {release: {row.file for row in rows if row.release == release} for release in {row.release for row in rows}}


def test_a_refresh_rewrites_only_changed_values(spark):
    name = "parts_test"
    before = _files(refresh_partitions(spark.createDataFrame(FIRST, SCHEMA), name, "release"))
    steps = {
        # A null that changes its column, a repeat less, a new value and one that is gone; the order doesn't matter.
        "changed": [(4, "日本", None, None), (2, "b=1/x 'y'", 2.0, None), (1, "a", 1.0, None), (5, "d", 5.0, 5.0)],
        "back": FIRST,
        "same": FIRST[::-1],
        "empty": [],
    }
    files = {}
    for step, rows in steps.items():
        stored = refresh_partitions(spark.createDataFrame(rows, SCHEMA), name, "release")
        assert Counter(map(tuple, stored.collect())) == Counter(rows), step
        files[step] = _files(stored)
    assert files["changed"]["日本"] == before["日本"] and files["changed"]["a"].isdisjoint(before["a"])
    assert files["same"] == files["back"] and files["back"]["日本"] == before["日本"]


def test_a_refresh_cut_short_is_completed_by_the_next(spark, monkeypatch):
    name, later = "parts_cut_test", [(9, "a", 9.0, 9.0), (3, "c", 4.0, 4.0)]
    refresh_partitions(spark.createDataFrame(FIRST, SCHEMA), name, "release")
    with monkeypatch.context() as patch:
        patch.setattr("seriesmart.sources.partitions.matching_paths", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_partitions(spark.createDataFrame(later, SCHEMA), name, "release")
    for rows in (later, FIRST):
        stored = refresh_partitions(spark.createDataFrame(rows, SCHEMA), name, "release")
        assert Counter(map(tuple, stored.collect())) == Counter(rows)


def test_rows_without_a_value_are_refused(spark):
    with pytest.raises(ValueError, match="release is null"):
        refresh_partitions(spark.createDataFrame([(1, None, 1.0, 1.0)], SCHEMA), "parts_null_test", "release")


def test_only_trusted_releases_of_the_period_are_read(spark, tiny_dir, capsys):
    df = indicators.splice_reporting_period(spark, tiny_dir)
    capsys.readouterr()
    df.explain(mode="formatted")
    assert "dynamicpruning" in capsys.readouterr().out
    releases = {row.source_file for row in df.select("source_file").distinct().collect()}
    assert releases == {"2012_2022", "2023_2025"}
