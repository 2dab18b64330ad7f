"""Catalogue of the library's jobs by name, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from seriesmart.plans import indicators as ind
from seriesmart.plans import marts
from seriesmart.plans import raw_layer as rl
from seriesmart.plans import search_interest as si
from seriesmart.plans import workbooks as wb

JOBS = {
    # search interest
    "stage_series": si.stage_series,
    "calibrate_series": si.calibrate_series,
    "anchor_means": si.anchor_means,
    "anchor_factors": si.anchor_factors,
    "apply_factors": si.apply_factors,
    "calibrate_linked_groups": si.calibrate_linked_groups,
    "missing_anchor_groups": si.missing_anchor_groups,
    "tag_series": si.tag_series,
    "unpivot_series": si.unpivot_series,
    "join_labels": si.join_labels,
    "unlabelled_series": si.unlabelled_series,
    "series_completeness": si.series_completeness,
    "incomplete_years": si.incomplete_years,
    "export_load_duplicates": si.export_load_duplicates,
    "reconcile_series_labels": si.reconcile_series_labels,
    # indicators
    "splice_releases": ind.splice_releases,
    "splice_reporting_period": ind.splice_reporting_period,
    "untrusted_rows": ind.untrusted_rows,
    "release_coverage": ind.release_coverage,
    "stage_indicators": ind.stage_indicators,
    "indicator_completeness": ind.indicator_completeness,
    "group_counts": ind.group_counts,
    "distinct_members": ind.distinct_members,
    "distinct_occupations": ind.distinct_occupations,
    "duplicate_keys": ind.duplicate_keys,
    "null_counts": ind.null_counts,
    "check_expected_counts": ind.check_expected_counts,
    "reconcile_overlap": ind.reconcile_overlap,
    "release_overlaps": ind.release_overlaps,
    "revision_history": ind.revision_history,
    "national_demand": ind.national_demand,
    "adjust_seasonality": ind.adjust_seasonality,
    "unified_view": ind.unified_view,
    "wide_indicator_view": ind.wide_indicator_view,
    "publish_view": ind.publish_wide_view,
    "wide_yearly_means": ind.wide_yearly_means,
    "first_rows": ind.first_rows,
    "unified_rows_by_year": ind.unified_rows_by_year,
    "wide_rows_by_year": ind.wide_rows_by_year,
    "wide_view_null_counts": ind.wide_view_null_counts,
    # marts
    "monthly_mart": marts.monthly_mart,
    "yearly_mart": marts.yearly_mart,
    "replace_table": marts.store_yearly_mart,
    "report_demand_counts": marts.report_demand_counts,
    "report_demand_ratio": marts.report_demand_ratio,
    "report_role_interest": marts.report_role_interest,
    "report_beginner_interest": marts.report_beginner_interest,
    "report_overview": marts.report_overview,
    "profile_tables": marts.profile_tables,
    "profile_groups": marts.profile_groups,
    "profile_marts": marts.profile_marts,
    "profile_yearly_groups": marts.profile_yearly_groups,
    "yearly_values_by_method": marts.yearly_values_by_method,
    "duplicate_mart_keys": marts.duplicate_mart_keys,
    "find_series_gaps": marts.find_series_gaps,
    "interest_demand_lag": marts.interest_demand_lag,
    "table_row_counts": marts.table_row_counts,
    "refresh_marts": marts.refresh_marts,
    "describe_tables": marts.describe_tables,
    "audit_layers": marts.audit_layers,
    "profile_series_groups": marts.profile_series_groups,
    "profile_series_keywords": marts.profile_series_keywords,
    "profile_indicator_metrics": marts.profile_indicator_metrics,
    # workbooks
    "scan_workbook_cells": wb.scan_workbook_cells,
    "workbook_sheet_catalog": wb.workbook_sheet_catalog,
    "resolve_sheets": wb.resolve_sheets,
    "suggest_sheet_names": wb.suggest_sheet_names,
    "check_sheet_layout": wb.check_sheet_layout,
    "workbook_faults": wb.workbook_faults,
    "header_months": wb.header_months,
    "extract_crosstab": wb.extract_crosstab,
    "search_cells": wb.search_cells,
    "top_hits_per_sheet": wb.top_hits_per_sheet,
    "ingest_workbooks": wb.ingest_workbooks,
    "export_release_csv": wb.export_release_csv,
    "decode_workbooks": wb.decode_workbooks,
    "ingest_delivery": wb.ingest_delivery,
    # raw layer
    "scan_wide_exports": rl.scan_wide_exports,
    "scan_long_observations": rl.scan_long_observations,
    "external_observation_table": rl.external_observation_table,
    "stream_observation_files": rl.stream_observation_files,
    "merge_export_loads": rl.merge_export_loads,
    "keep_calibration_current": rl.keep_calibration_current,
}
