"""Search-interest staging and calibration across separately normalised export groups.

An export group's series are normalised to 0-100 together, so two groups are not comparable.
A family shares one anchor series between its base group and its rescaled groups; the ratio of
the base group's anchor mean to a rescaled group's anchor mean puts the rescaled group on the
base scale. Stand-alone groups keep their own scale at factor 1.0.

Plan shape: the label lookup is pivoted to one small row per export and joined to the wide
export rows on ``export_id`` before the cells are expanded, so the big side is joined once and
in its narrow form. Anchor means are partial aggregates per export (map-side combined, so a
hot export cannot overload one task), and the per-group factors, one row per group, are joined
back; adaptive execution broadcasts them once their size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.columns import safe_ratio, strip_outer_space
from seriesmart.operators.reshape import within
from seriesmart.session import store

SLOTS = (1, 2, 3, 4, 5)
ROLE_NAME = "role_name"
BASE, RESCALED, STANDALONE = "base", "rescaled", "standalone"


def anchor_flag(keyword, keyword_type, anchor_keyword) -> F.Column:
    """True when a label is its group's anchor series: same keyword, type ``role_name``."""
    return F.coalesce((keyword == anchor_keyword) & (keyword_type == F.lit(ROLE_NAME)), F.lit(False))


def tag_series(slots: DataFrame, groups: DataFrame) -> DataFrame:
    """Catalogue every lookup row with its group's family, role and anchor flag.

    Lookup rows of exports without a group row keep null family and role and a false flag.
    """
    g = groups.select("export_id", "family_id", "role", "anchor_keyword")
    return slots.join(g, "export_id", "left").select(
        "export_id", "slot", "keyword", "keyword_type", "family_id", "role",
        anchor_flag(F.col("keyword"), F.col("keyword_type"), F.col("anchor_keyword")).alias("is_anchor"),
    )


def export_labels(slots: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per labelled export: family, role and, per slot, keyword, type and anchor flag."""
    per_export = slots.groupBy("export_id").agg(
        *[F.max(F.when(F.col("slot") == k, F.struct("keyword", "keyword_type"))).alias(f"label{k}") for k in SLOTS]
    )
    g = groups.select("export_id", "family_id", "role", "anchor_keyword")
    joined = per_export.join(g, "export_id", "left")
    return joined.select(
        "export_id", "family_id", "role",
        *[
            F.struct(
                F.col(f"label{k}.keyword").alias("keyword"),
                F.col(f"label{k}.keyword_type").alias("keyword_type"),
                anchor_flag(F.col(f"label{k}.keyword"), F.col(f"label{k}.keyword_type"), F.col("anchor_keyword"))
                .alias("is_anchor"),
            ).alias(f"label{k}")
            for k in SLOTS
        ],
    )


def labelled_cells(exports: DataFrame, slots: DataFrame, groups: DataFrame) -> DataFrame:
    """Every non-null, labelled cell of the wide export rows, one row per cell.

    Columns: month, export_id, family_id, role, slot, keyword, keyword_type, trend_value,
    is_anchor. Repeated and reloaded export rows each give their own cells.
    """
    labels = export_labels(slots, groups)
    wide = exports.select("export_id", "month", *[f"v{k}" for k in SLOTS]).join(labels, "export_id")
    cells = F.array(*[
        F.struct(
            F.lit(k).alias("slot"),
            F.col(f"label{k}.keyword").alias("keyword"),
            F.col(f"label{k}.keyword_type").alias("keyword_type"),
            F.col(f"v{k}").alias("trend_value"),
            F.col(f"label{k}.is_anchor").alias("is_anchor"),
        )
        for k in SLOTS
    ])
    long = wide.select("month", "export_id", "family_id", "role", F.inline(cells))
    return long.filter(F.col("trend_value").isNotNull() & F.col("keyword").isNotNull())


def stage_series(exports: DataFrame, slots: DataFrame, groups: DataFrame, start, end) -> DataFrame:
    """Wide export rows within the period to one long table of labelled series values.

    Labels come from the lookup, never from export headers; unlabelled columns and null cells
    give no row; zeros and repeated export rows stay.
    """
    cells = labelled_cells(within(exports, start, end), slots, groups)
    return cells.select("month", "export_id", "family_id", "keyword", "keyword_type", "trend_value", "is_anchor")


def anchor_stats(staged: DataFrame) -> DataFrame:
    """Per export group: number of anchor rows and their mean value (repeats counted)."""
    return staged.filter(F.col("is_anchor")).groupBy("export_id").agg(
        F.count(F.lit(1)).alias("anchor_rows"), F.avg(F.col("trend_value").cast("double")).alias("anchor_mean")
    )


def anchor_means(staged: DataFrame, groups: DataFrame) -> DataFrame:
    """Anchor mean of each base or rescaled group that has anchor rows."""
    g = groups.filter(F.col("role").isin(BASE, RESCALED)).select("export_id", "family_id", "role")
    return g.join(anchor_stats(staged), "export_id").select(
        "export_id", "family_id", "role", "anchor_rows", "anchor_mean"
    )


def _group_means(staged: DataFrame, groups: DataFrame) -> DataFrame:
    g = groups.select("export_id", "family_id", "role")
    return g.join(anchor_stats(staged), "export_id", "left")


def _family_base(means: DataFrame) -> DataFrame:
    # One base group per family; with several, the lowest export_id is the base.
    return means.filter(F.col("role") == BASE).groupBy("family_id").agg(
        F.min("export_id").alias("base_export_id"),
        F.min_by("anchor_mean", "export_id").alias("base_mean"),
        F.min_by("anchor_rows", "export_id").alias("base_anchor_rows"),
    )


def anchor_factors(staged: DataFrame, groups: DataFrame) -> DataFrame:
    """Factor of each rescaled group: its family's base anchor mean over its own anchor mean.

    A ratio of means, not a mean of monthly ratios; null when either mean is missing, the
    group's mean is zero, or the ratio is not finite.
    """
    means = _group_means(staged, groups)
    rescaled = means.filter(F.col("role") == RESCALED).join(_family_base(means), "family_id", "left")
    return rescaled.select(
        "export_id", "family_id", "base_export_id", "base_mean",
        F.col("anchor_mean").alias("group_mean"),
        safe_ratio(F.col("base_mean"), F.col("anchor_mean")).alias("factor"),
    )


def group_factors(staged: DataFrame, groups: DataFrame, rescaled: DataFrame | None = None) -> DataFrame:
    """Factor of every configured group: exactly 1.0 for base and stand-alone groups, the
    anchor ratio for rescaled groups, null for groups with no role. One row per group.
    ``rescaled`` (export_id, factor) replaces the anchor ratios.

    The factors are computed at once and stored, so that Spark knows their size when it joins the
    long series to them, and does not shuffle the series if they are few.
    """
    rescaled = anchor_factors(staged, groups) if rescaled is None else rescaled
    rescaled = rescaled.select("export_id", F.col("factor").alias("ratio"))
    g = groups.select("export_id", "role").join(rescaled, "export_id", "left")
    factor = (
        F.when(F.col("role").isin(BASE, STANDALONE), F.lit(1.0))
        .when(F.col("role") == RESCALED, F.col("ratio"))
    )
    return store(g.select("export_id", "role", factor.alias("adjustment_factor")), "group-factors")


def apply_factors(staged: DataFrame, factors: DataFrame) -> DataFrame:
    """Attach each group's factor to its rows and rescale; keeps original and adjusted values.

    Rows of exports without a factor row get a null factor and a null adjusted value.
    """
    joined = staged.join(factors, "export_id", "left")
    original = F.col("trend_value").cast("double")
    return joined.select(
        "month", "export_id", "family_id", "keyword", "keyword_type",
        original.alias("original_trend_value"),
        (original * F.col("adjustment_factor")).alias("adjusted_trend_value"),
        "adjustment_factor", "is_anchor", "role",
    )


def is_kept(role, is_anchor) -> F.Column:
    """False for the anchor rows of rescaled groups, which repeat those of the base group."""
    return ~(F.coalesce(role == RESCALED, F.lit(False)) & is_anchor)


def calibrate(staged: DataFrame, groups: DataFrame, on_missing_anchor: str = "null",
              rescaled: DataFrame | None = None) -> DataFrame:
    """Put rescaled groups on their family's base scale and drop their duplicate anchor rows.

    Results are neither rounded nor clamped. ``on_missing_anchor`` decides what happens when a
    rescaled group or its family's base group has no anchor rows:

    - ``"null"`` (default): that group's rows stay, with null factor and values; other groups
      are unaffected.
    - ``"error"``: the job fails, naming these groups.
    - ``"empty"``: the result is empty, as when the factor relation of a cross join is empty.

    ``rescaled`` (export_id, factor) gives the rescaled groups other factors than those of their anchors.
    """
    if on_missing_anchor not in ("null", "error", "empty"):
        raise ValueError("on_missing_anchor must be 'null', 'error' or 'empty'")
    adjusted = apply_factors(staged, group_factors(staged, groups, rescaled))
    out = adjusted.filter(is_kept(F.col("role"), F.col("is_anchor"))).select(
        "month", "export_id", "family_id", "keyword", "keyword_type",
        "original_trend_value", "adjusted_trend_value", "adjustment_factor", "is_anchor",
    )
    if on_missing_anchor == "null":
        return out
    missing = missing_anchor_groups(staged, groups).filter(F.col("reason").isin("no_base_anchor", "no_anchor_rows"))
    if on_missing_anchor == "error":
        named = [r.export_id for r in missing.orderBy("export_id").collect()]
        if named:
            raise ValueError(f"export groups without anchor rows: {named}")
        return out
    # "empty": keep rows only when no group lacks its anchor, as an uncorrelated EXISTS
    # subquery that Spark evaluates once.
    return out.filter(~missing.exists())


def missing_anchor_groups(staged: DataFrame, groups: DataFrame) -> DataFrame:
    """Groups whose calibrated values are null, with the first reason that applies:
    ``not_configured``, ``no_base_anchor``, ``no_anchor_rows`` or ``zero_anchor_mean``."""
    means = _group_means(staged, groups)
    rows = means.join(_family_base(means), "family_id", "left")
    factor = safe_ratio(F.col("base_mean"), F.col("anchor_mean"))
    reason = (
        F.when(F.col("role").isNull(), F.lit("not_configured"))
        .when(F.col("base_mean").isNull(), F.lit("no_base_anchor"))
        .when(F.col("anchor_mean").isNull(), F.lit("no_anchor_rows"))
        .when(F.col("anchor_mean") == 0, F.lit("zero_anchor_mean"))
        .otherwise(F.lit("non_finite_factor"))
    )
    flagged = rows.filter(F.col("role").isNull() | ((F.col("role") == RESCALED) & factor.isNull()))
    return flagged.select("export_id", "family_id", reason.alias("reason"))


def reconcile_labels(slots: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare the label lookup with each export's header line, by slot.

    Header labels lose ideographic spaces, outer white space and a final ``: geo`` or ``: (geo)`` first.
    """
    headers = groups.select("export_id", "geo", F.posexplode("header").alias("slot", "text")).filter("slot > 0")
    label = strip_outer_space(F.translate("text", "\u3000", " "))
    plain = label
    for ending in (F.concat(F.lit(": "), F.col("geo")), F.concat(F.lit(": ("), F.col("geo"), F.lit(")"))):
        plain = F.when(F.endswith(label, ending), F.left(label, F.length(label) - F.length(ending))).otherwise(plain)
    named = headers.select("export_id", "slot", plain.alias("header_label")).filter("header_label IS NOT NULL")
    found = named.join(slots.select("export_id", "slot", "keyword", F.lit(True).alias("listed")), ["export_id", "slot"], "full")
    status = (
        F.when(F.col("listed").isNull(), "unlabelled").when(F.col("header_label").isNull(), "no_header")
        .when(F.col("header_label") == F.col("keyword"), "same").otherwise("differs")
    )
    return found.select("export_id", "slot", "header_label", "keyword", status.alias("status"))
