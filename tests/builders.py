"""Small hand-built inputs for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from seriesmart.sources.tables import (
    ENTITY_ROWS, INDICATOR_OBS, RELEASE_PERIODS, SHEET_CELLS, SHEET_TARGETS, TREND_EXPORTS, TREND_GROUPS,
    TREND_SLOTS, WORKBOOK_FILES, WORKBOOK_SHEETS,
)

LOADED = dt.datetime(2026, 1, 1, 0, 0, 0)


def month(y: int, m: int, d: int = 1) -> dt.date:
    return dt.date(y, m, d)


def exports(spark, rows):
    """rows: (export_id, date, [v1..v5]) with fewer values padded by nulls."""
    data = [(e, d, *(list(vs) + [None] * (5 - len(vs))), LOADED) for e, d, vs in rows]
    return spark.createDataFrame(data, TREND_EXPORTS)


def slots(spark, rows):
    """rows: (export_id, slot, keyword, keyword_type)."""
    return spark.createDataFrame(rows, TREND_SLOTS)


def groups(spark, rows):
    """rows: (export_id, family_id, role, anchor_keyword)."""
    data = [(e, f, r, a, "JP", f"f{e}.csv", ["Time"], LOADED) for e, f, r, a in rows]
    return spark.createDataFrame(data, TREND_GROUPS)


def observations(spark, rows):
    """rows: (month, office, occupation, metric, value, unit, release)."""
    return spark.createDataFrame(rows, INDICATOR_OBS)


def manifest(spark, rows):
    """rows: (release_id, start, end)."""
    return spark.createDataFrame([(r, s, e, e, None) for r, s, e in rows], RELEASE_PERIODS)


def files(spark, rows):
    """rows: (path, release_id, office_code)."""
    return spark.createDataFrame([(p, r, o, None, 1, LOADED) for p, r, o in rows], WORKBOOK_FILES)


def sheets(spark, rows):
    return spark.createDataFrame(rows, WORKBOOK_SHEETS)


def cells(spark, rows):
    """rows: (path, sheet, row, col, value) where value is text (str) or number (float)."""
    def address(r, c):
        letters = ""
        while c:
            c, rem = divmod(c - 1, 26)
            letters = chr(65 + rem) + letters
        return f"{letters}{r}"

    data = [(p, s, 0, r, c, address(r, c), v if isinstance(v, str) else None,
             float(v) if not isinstance(v, str) else None) for p, s, r, c, v in rows]
    return spark.createDataFrame(data, SHEET_CELLS)


def targets(spark, rows):
    return spark.createDataFrame(rows, SHEET_TARGETS)


def entity_rows(spark, rows):
    return spark.createDataFrame(rows, ENTITY_ROWS)
