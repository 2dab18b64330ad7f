"""Search-interest jobs: staging, calibration and their audits over the raw export tables.

Reporting period: 2013-01 to 2025-12, compared with ``month`` as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.columns import year_of
from seriesmart.operators import calibration as cal
from seriesmart.operators import quality
from seriesmart.operators.linking import linked_factors
from seriesmart.operators.reshape import unpivot_columns, within
from seriesmart.session import store
from seriesmart.sources.catalog import replace_table
from seriesmart.sources.layers import store_layer
from seriesmart.sources.tables import RawTables

#: Reporting period, first and last month inclusive.
PERIOD_START, PERIOD_END = "2013-01-01", "2025-12-01"

SLOT_COLUMNS = {f"v{k}": k for k in cal.SLOTS}


def staged_series(raw: RawTables, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Staged series over the raw tables, not stored."""
    return cal.stage_series(raw.trend_exports, raw.trend_slots, raw.trend_groups, start, end)


def most_cells(raw: RawTables) -> int:
    """A bound for the number of search values: all cells of the exports, whose rows the file footers count."""
    return len(cal.SLOTS) * raw.trend_exports.count()


def calibrated_series(raw: RawTables, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Calibrated series over the raw tables, not stored."""
    return cal.calibrate(staged_series(raw, start, end), raw.trend_groups)


def stage_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled long series within the period; replaces the stored ``staged_series`` table."""
    return store_layer(staged_series(RawTables(spark, base_dir)), "staged_series")


def calibrate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescaled groups on their family's base scale; replaces ``calibrated_series``."""
    return store_layer(calibrated_series(RawTables(spark, base_dir)), "calibrated_series")


def anchor_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anchor mean and anchor row count of every base or rescaled group."""
    raw = RawTables(spark, base_dir)
    return cal.anchor_means(staged_series(raw), raw.trend_groups)


def anchor_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale factor of every rescaled group, with both means and the base group."""
    raw = RawTables(spark, base_dir)
    return cal.anchor_factors(staged_series(raw), raw.trend_groups)


def calibrate_linked_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale factor of every rescaled group, found through other shared series where its anchor is of no use.

    The series calibrated with these factors replace the table ``linked_series``.
    """
    raw = RawTables(spark, base_dir)
    staged = staged_series(raw)
    factors = store(linked_factors(staged, raw.trend_groups), "linked-factors")
    replace_table(cal.calibrate(staged, raw.trend_groups, rescaled=factors), "linked_series")
    return factors


def apply_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row with its group's factor and rescaled value, anchor rows included."""
    raw = RawTables(spark, base_dir)
    staged = staged_series(raw)
    adjusted = cal.apply_factors(staged, cal.group_factors(staged, raw.trend_groups))
    return adjusted.select(
        "month", "export_id", "family_id", "keyword", "keyword_type",
        "original_trend_value", "adjusted_trend_value", "adjustment_factor",
    )


def missing_anchor_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups left without usable calibrated values, with the reason."""
    raw = RawTables(spark, base_dir)
    return cal.missing_anchor_groups(staged_series(raw), raw.trend_groups)


def tag_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lookup row with its family, role and anchor flag."""
    raw = RawTables(spark, base_dir)
    return cal.tag_series(raw.trend_slots, raw.trend_groups)


def export_cells(exports: DataFrame) -> DataFrame:
    """Every non-null cell of the wide export rows: export_id, month, slot, value, loaded_at."""
    return unpivot_columns(exports, ["export_id", "month", "loaded_at"], SLOT_COLUMNS, "slot", "value").select(
        "export_id", "month", "slot", "value", "loaded_at"
    )


def unpivot_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-null export cell over the whole time span."""
    return export_cells(RawTables(spark, base_dir).trend_exports)


def join_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export cells with their lookup labels; unlabelled cells drop out."""
    raw = RawTables(spark, base_dir)
    cells = export_cells(raw.trend_exports)
    return cells.join(raw.trend_slots, ["export_id", "slot"]).select(
        "export_id", "month", "slot", "keyword", "keyword_type", "value"
    )


def unlabelled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export columns holding values but no label, with their number of non-null cells.

    Cells are counted per (export, slot) before the lookup is consulted, so the anti join
    sees one row per column rather than one per cell.
    """
    raw = RawTables(spark, base_dir)
    counts = export_cells(raw.trend_exports).groupBy("export_id", "slot").agg(F.count(F.lit(1)).alias("cell_count"))
    labelled = raw.trend_slots.select("export_id", "slot")
    return counts.join(labelled, ["export_id", "slot"], "left_anti").select("export_id", "slot", "cell_count")


def series_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years of a staged series (export, keyword) with other than twelve distinct months."""
    raw = RawTables(spark, base_dir)
    return quality.incomplete_years(staged_series(raw), by=("export_id", "keyword"), rows=most_cells(raw))


def incomplete_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years of the raw exports, over the whole table, with other than twelve distinct months."""
    months = RawTables(spark, base_dir).trend_exports.select("month").distinct()
    counts = months.groupBy(year_of("month").alias("year")).agg(F.count(F.lit(1)).alias("month_count"))
    return counts.filter(F.col("month_count") != 12)


def export_load_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export months loaded more than once: rows, distinct loads, and whether all rows agree.

    Agreement is decided without a distinct over the values: every column must be all null or
    have equal smallest and largest values with no nulls.
    """
    exports = RawTables(spark, base_dir).trend_exports
    values = [f"v{k}" for k in cal.SLOTS]
    aggs = [F.count(F.lit(1)).alias("row_count"), F.count_distinct("loaded_at").alias("load_count")]
    for v in values:
        aggs += [F.count(v).alias(f"{v}_n"), F.min(v).alias(f"{v}_lo"), F.max(v).alias(f"{v}_hi")]
    grouped = exports.groupBy("export_id", "month").agg(*aggs).filter(F.col("row_count") > 1)
    identical = F.lit(True)
    for v in values:
        same = (F.col(f"{v}_n") == 0) | ((F.col(f"{v}_n") == F.col("row_count")) & (F.col(f"{v}_lo") == F.col(f"{v}_hi")))
        identical = identical & same
    return grouped.select("export_id", "month", "row_count", "load_count", identical.alias("identical"))


def reconcile_series_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export slot's lookup label beside the one in the export's own header line, with a status:
    ``same``, ``differs``, ``unlabelled`` (no lookup row) or ``no_header``."""
    raw = RawTables(spark, base_dir)
    return cal.reconcile_labels(raw.trend_slots, raw.trend_groups)
