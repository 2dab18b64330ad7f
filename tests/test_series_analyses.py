"""Linked calibration, sheet suggestions and gaps against plain Python, with made-up values."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from seriesmart.operators import demand, marts, quality, reshape
from seriesmart.operators.calibration import stage_series
from seriesmart.operators.crosstab import suggest_sheet_names
from seriesmart.operators.linking import linked_factors
from seriesmart.operators.quality import missing_months
from seriesmart.plans import search_interest, workbooks
from seriesmart.sources.catalog import read_stored
from seriesmart.sources.tables import RawTables
from tests.builders import exports, files, groups, month, observations, sheets, slots, targets


def plain_factors(staged, group_rows, anchors):
    """Least squares over every link of every family, known groups included, solved family by family."""
    held = defaultdict(lambda: defaultdict(list))
    for row in staged:
        if row.keyword_type == "role_name":
            held[row.export_id, row.keyword][row.month].append(row.trend_value)
    families, expected = defaultdict(list), {}
    for group in group_rows:
        if group.role in ("base", "rescaled"):
            families[group.family_id].append((group.export_id, 1.0 if group.role == "base" else anchors[group.export_id]))
    for members in families.values():
        known, links = dict(members), []
        for i, (a, _) in enumerate(members):
            for b, _ in members[:i]:
                for keyword in {k for e, k in list(held) if e == a} & {k for e, k in list(held) if e == b}:
                    common = set(held[a, keyword]) & set(held[b, keyword])
                    if common and known[a] != 0 and known[b] != 0:
                        means = [np.mean([v for m in common for v in held[e, keyword][m]]) for e in (a, b)]
                        if min(means) > 0:
                            links.append((a, b, len(common), math.log(means[0] / means[1])))
        reached = {e for e, factor in members if factor}
        for _ in members:
            reached |= {e for a, b, *_ in links if a in reached or b in reached for e in (a, b)}
        unknown = [e for e, factor in members if factor is None and e in reached]
        rows, wanted = [], []
        for a, b, n, difference in links:
            row, right = [0.0] * len(unknown), -difference
            for e, sign in ((a, 1), (b, -1)):
                if e in unknown:
                    row[unknown.index(e)] = sign
                elif known[e] is None:
                    break
                else:
                    right -= sign * math.log(known[e])
            else:
                rows.append([math.sqrt(n) * v for v in row])
                wanted.append(math.sqrt(n) * right)
        logs = np.linalg.lstsq(np.array(rows), np.array(wanted))[0] if unknown else []
        logs = {e: math.log(factor) for e, factor in members if factor} | dict(zip(unknown, logs))
        for e, factor in members:
            own = [(n, logs[a] - logs[b] + difference) for a, b, n, difference in links if e in (a, b)] if e in unknown else []
            error = math.sqrt(sum(n * rest ** 2 for n, rest in own) / sum(n for n, _ in own)) if own else None
            link = "anchor" if factor is not None else "shared" if e in unknown else "none"
            expected[e] = (factor if factor is not None else math.exp(logs[e]) if e in unknown else None, link, error)
    return expected


def check_factors(found, expected):
    for row in found:
        factor, link, error = expected[row.export_id]
        assert row.link == link, row
        assert row.factor == (None if factor is None else pytest.approx(factor, rel=1e-9)), row
        assert row.error == (None if error is None else pytest.approx(error, rel=1e-6, abs=1e-9)), row


def test_factors_through_shared_series(spark):
    """Family 1: group 2 has its anchor, 3 and 4 lack it; 5 shares nothing; 6 and 7 share only with each other."""
    def months(n):
        return [month(2015, at + 1) for at in range(n)]

    rows = [(1, m, [50, 20, 8]) for m in months(6)] + [(2, m, [25, 10]) for m in months(6)]
    rows += [(3, m, [40 + at, 15]) for at, m in enumerate(months(4))] + [(3, months(1)[0], [90, 15])]
    rows += [(4, m, [30, 7, 5 + at]) for at, m in enumerate(months(5))] + [(5, m, [9]) for m in months(3)]
    rows += [(6, m, [9, 0]) for m in months(3)] + [(7, m, [3, 1]) for m in months(3)]
    labels = [
        (1, 1, "anchor"), (1, 2, "x"), (1, 3, "y"), (2, 1, "anchor"), (2, 2, "x"), (3, 1, "x"), (3, 2, "z"), (4, 1, "z"),
        (4, 2, "y"), (4, 3, "x"), (5, 1, "alone"), (6, 1, "pair"), (6, 2, "x"), (7, 1, "pair"), (7, 2, "other"),
    ]
    table = groups(spark, [(1, 1, "base", "anchor"), *((e, 1, "rescaled", "anchor") for e in range(2, 8))])
    staged = stage_series(
        exports(spark, rows), slots(spark, [(*label, "role_name") for label in labels]), table, "2013-01-01", "2025-12-01"
    )
    found = linked_factors(staged, table).collect()
    assert {row.export_id: row.link for row in found} == {2: "anchor", 3: "shared", 4: "shared", 5: "none", 6: "none", 7: "none"}
    check_factors(found, plain_factors(staged.collect(), table.collect(), {2: 2.0} | dict.fromkeys(range(3, 8))))
    assert linked_factors(staged.limit(0), table).filter("link = 'none'").count() == 6


@pytest.mark.parametrize("table_set", ["tiny_dir", "small_dir", "odd_dir"])
def test_linked_calibration_of_the_tables(spark, request, table_set):
    base_dir = request.getfixturevalue(table_set)
    raw = RawTables(spark, base_dir)
    anchors = {row.export_id: row.factor for row in search_interest.anchor_factors(spark, base_dir).collect()}
    found = search_interest.calibrate_linked_groups(spark, base_dir).collect()
    assert {row.export_id for row in found} == set(anchors)
    check_factors(found, plain_factors(search_interest.staged_series(raw).collect(), raw.trend_groups.collect(), anchors))
    stored = {row.export_id: row.adjustment_factor for row in read_stored(spark, "linked_series").select("export_id", "adjustment_factor").distinct().collect()}
    assert all(stored[row.export_id] == row.factor for row in found if row.export_id in stored)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("table_set", ["tiny_dir", "small_dir", "odd_dir"])
def test_suggested_sheets_are_the_closest(spark, request, table_set):
    base_dir = request.getfixturevalue(table_set)
    names = defaultdict(list)
    for row in RawTables(spark, base_dir).workbook_sheets.collect():
        names[row.path].append((row.sheet_index, row.sheet))
    faults = workbooks.workbook_faults(spark, base_dir).filter("fault = 'missing_sheet'").collect()
    expected = set()
    for fault in faults:
        distance, _, sheet = min((edit_distance(sheet.strip(), fault.sheet), at, sheet) for at, sheet in names[fault.path])
        expected.add((fault.path, fault.sheet, sheet, distance))
    found = workbooks.suggest_sheet_names(spark, base_dir).collect()
    assert len(found) == len(faults) and set(map(tuple, found)) == expected


def test_ties_between_sheets_go_to_the_first(spark):
    found = suggest_sheet_names(
        files(spark, [("a", "r", "A")]), sheets(spark, [("a", "表２", 1), ("a", " 表３ ", 0), ("a", "別の表です", 2)]),
        targets(spark, [("　表１", "m", "人")]),
    )
    assert [tuple(row) for row in found.collect()] == [("a", "表１", " 表３ ", 1)]


def test_gaps_cross_years_and_reach_the_ends(spark):
    dates = [dt.date(2013, 3, 15), dt.date(2013, 4, 1), dt.date(2013, 4, 1), dt.date(2015, 1, 1), dt.date(2016, 1, 1)]
    table = spark.createDataFrame([("a", d) for d in dates] + [("late", dt.date(2016, 1, 1)), (None, dt.date(2013, 1, 1))], "name string, month date")
    found = missing_months(table, ["name"], "2013-01-01", "2015-12-01").collect()
    assert {tuple(row) for row in found} == {
        ("a", month(2013, 1), month(2013, 2), 2), ("a", month(2013, 5), month(2014, 12), 20), ("a", month(2015, 2), month(2015, 12), 11),
        (None, month(2013, 2), month(2015, 12), 35),
    }


@pytest.fixture
def many_series(spark, monkeypatch):
    """480 rows of 40 made-up series, of which a task may take 20."""
    monkeypatch.setattr(reshape, "TASK_ROWS", 20)
    return observations(spark, [(month(2015, at), f"{office}", "x", "m", float(at), "人", "r") for office in range(40) for at in range(1, 13)])


def test_seasonality_deals_series_out_by_rows(many_series):
    """However well the rows compress, their number per task is bounded."""
    found = demand.adjust_seasonality(many_series)
    assert found.rdd.getNumPartitions() >= 24 and found.count() == 480


def test_seasonality_joins_spellings_and_keeps_series_without_names(spark):
    rows = [("x", "m", 1.0), ("　x ", "m", 3.0), ("　x ", "m", 3.0), (None, "m", 4.0), (None, None, 5.0), ("x", None, 6.0), ("y", "m", None)]
    obs = observations(spark, [(month(2015, 1), "1", name, metric, value, "人", "r") for name, metric, value in rows])
    found = [(row.occupation_name, row.metric_name, row.value) for row in demand.adjust_seasonality(obs).collect()]
    assert sorted(found, key=lambda row: row[2]) == [("x", "m", 3.0), (None, "m", 4.0), (None, None, 5.0), ("x", None, 6.0)]
    assert demand.adjust_seasonality(obs.limit(0)).count() == 0


def test_violations_deal_series_out_by_rows(many_series, capsys):
    found = quality.series_violations(many_series.union(many_series), demand.SERIES_KEY, "t")
    assert {(row.check_name, row.violations) for row in found.collect()} == {("duplicate_keys", 480), ("incomplete_years", 0)}
    capsys.readouterr()
    found.explain()
    assert "metric_name#" in (plan := capsys.readouterr().out) and ", 48), REPARTITION_BY_NUM" in plan


def test_repeated_keys_deal_series_out_by_rows(many_series):
    monthly = marts.conform_indicators(many_series.union(many_series))
    found = marts.repeated_keys(monthly)
    assert found.rdd.getNumPartitions() >= 48 and found.filter("table_name = 'monthly_mart' AND row_count = 2").count() == 480


def test_completeness_deals_series_out_by_rows(many_series):
    found = quality.incomplete_years(many_series.filter("month(month) > 1"), by=demand.SERIES_KEY)
    assert found.rdd.getNumPartitions() >= 22 and {row.month_count for row in found.collect()} == {11}


def test_lags_are_compared_without_a_row_for_each(spark, capsys):
    """A made-up demand repeats the search series three months later, with gaps."""
    values = np.random.default_rng(1).integers(1, 100, 84).tolist()
    dates = [month(2013 + at // 12, at % 12 + 1) for at in range(84)]
    series = spark.createDataFrame([(1, d, float(v)) for d, v in zip(dates, values) if d.month != 5 or d.year != 2015], "id long, month date, value double")
    series = series.union(spark.createDataFrame([(2, d, 7.0) for d in dates], series.schema)).union(series.limit(20).replace(1, 3, "id"))
    wanted = spark.createDataFrame([("m", "1", d, -2.0 * v) for d, v in zip(dates[3:], values)], "metric_name string, office_code string, month date, value double")
    found = demand.lead_and_lag(series, wanted, ["id"])
    (row,) = found.collect()
    # 69 changes of demand, of which the missing month takes two.
    assert tuple(row) == (1, "m", 3, pytest.approx(-1), 67)
    assert demand.lead_and_lag(series, wanted.limit(0), ["id"]).count() == 0
    capsys.readouterr()
    found.explain()
    assert "Join" not in capsys.readouterr().out
