"""Release splicing and release audits for long indicator observations.

A release is trusted for one inclusive period, named in a manifest. Overlap between releases is
settled by the periods alone, never by de-duplication. The manifest is a fixed-size table;
Spark plans its joins as broadcast hash joins from its file size, so the observation side is
never shuffled to splice it.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.columns import strip_outer_space
from seriesmart.operators.reshape import as_date

#: Columns of a long observation table, in their stored order.
OBSERVATION_COLUMNS = ("month", "office_code", "occupation_name", "metric_name", "value", "unit", "source_file")
#: The grain of one observation within a release.
OBSERVATION_KEY = ("month", "office_code", "occupation_name", "metric_name")


def _periods(manifest: DataFrame) -> DataFrame:
    return manifest.select(
        F.col("release_id").alias("_release_id"), F.col("start_month").alias("_start"), F.col("end_month").alias("_end")
    )


def _trusted(obs: DataFrame, periods: DataFrame):
    return (obs["source_file"] == periods["_release_id"]) & obs["month"].between(periods["_start"], periods["_end"])


def splice(obs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows whose release is in the manifest and whose month lies in that release's period.

    Every member is kept and exact repeats stay; columns pass through unchanged.
    """
    periods = _periods(manifest)
    return obs.join(periods, _trusted(obs, periods), "left_semi")


def untrusted(obs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows the splice drops, with the reason: ``unlisted_release`` or ``outside_period``.

    Together with :func:`splice` this accounts for every input row exactly once.
    """
    periods = _periods(manifest)
    joined = obs.join(periods, obs["source_file"] == periods["_release_id"], "left")
    inside = F.col("month").between(F.col("_start"), F.col("_end"))
    reason = F.when(F.col("_release_id").isNull(), F.lit("unlisted_release")).when(
        ~F.coalesce(inside, F.lit(False)), F.lit("outside_period")
    )
    return joined.select(*OBSERVATION_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def release_coverage(obs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per release present in the data: month span, distinct months, rows, trusted period and
    rows outside it (all rows when the release is unlisted).

    Rows are first counted per (release, month), so the manifest join and the final
    aggregation see one row per release month instead of one per observation.
    """
    per_month = obs.groupBy("source_file", "month").agg(F.count(F.lit(1)).alias("n"))
    periods = _periods(manifest)
    joined = per_month.join(periods, per_month["source_file"] == periods["_release_id"], "left")
    outside = ~F.coalesce(F.col("month").between(F.col("_start"), F.col("_end")), F.lit(False))
    return joined.groupBy("source_file").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("month").alias("distinct_months"),
        F.sum("n").alias("row_count"),
        F.max("_start").alias("trusted_start"),
        F.max("_end").alias("trusted_end"),
        F.sum(F.when(outside, F.col("n")).otherwise(F.lit(0))).alias("rows_outside"),
    )


def release_overlaps(obs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Consecutive releases (ordered by trusted start, among the manifest's releases that hold
    observations) and the months in which both hold data: old_release, new_release,
    first_month, last_month and overlap_months.

    Months are reduced to one row per (release, month) before the join, so the join sees the
    release calendars, not the observations. The pairing runs on the fixed-size manifest.
    """
    order = Window.orderBy("start_month", "release_id")
    present = obs.select(F.col("source_file").alias("release_id")).distinct()
    pairs = manifest.join(present, "release_id", "left_semi").select(
        F.lag("release_id").over(order).alias("old_release"), F.col("release_id").alias("new_release")
    ).filter(F.col("old_release").isNotNull())
    months = obs.select("source_file", "month").distinct()
    old = months.select(F.col("source_file").alias("old_release"), "month")
    new = months.select(F.col("source_file").alias("new_release"), "month")
    both = pairs.join(old, "old_release").join(new, ["new_release", "month"])
    return both.groupBy("old_release", "new_release").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("overlap_months"),
    )


def reconcile(obs: DataFrame, pairs: Iterable[tuple[str, str, str, str]],
              key: Sequence[str] = OBSERVATION_KEY, value: str = "value") -> DataFrame:
    """Compare consecutive releases where their months overlap.

    ``pairs`` holds (old release, new release, first month, last month). Within each overlap,
    values are compared per key; exact repeats count once. One row per key that only one
    release has (``only_old`` / ``only_new``) or whose values differ (``differs``); null equals
    null, and null against a number differs.

    Both releases of a pair are read in one scan and folded into one row per key by a single
    aggregation (partial before the shuffle), so no join is needed and a hot key is combined
    map-side.
    """
    key = list(key)
    parts = []
    for old, new, start, end in pairs:
        window = obs.filter(
            F.col("month").between(as_date(start), as_date(end)) & F.col("source_file").isin(old, new)
        )
        is_old, is_new = F.col("source_file") == old, F.col("source_file") == new
        folded = window.groupBy(*key).agg(
            F.max(F.when(is_old, F.col(value))).alias("old_value"),
            F.max(F.when(is_new, F.col(value))).alias("new_value"),
            F.max(is_old).alias("_in_old"),
            F.max(is_new).alias("_in_new"),
        )
        status = (
            F.when(~F.col("_in_new"), F.lit("only_old"))
            .when(~F.col("_in_old"), F.lit("only_new"))
            .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("differs"))
        )
        parts.append(folded.select(
            F.lit(old).alias("old_release"), F.lit(new).alias("new_release"), *key,
            "old_value", "new_value", status.alias("status"),
        ).filter(F.col("status").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revision_history(obs: DataFrame, manifest: DataFrame) -> DataFrame:
    """How the releases that hold a key changed its value, one after the other.

    Releases follow each other by publication date, then id; unlisted ones are preliminary and come first.
    One row per key (occupation names without outer white space) that two releases or more hold:
    ``release_count``, ``first_value``, ``last_value``, ``revision_count`` (changes from one release to the
    next; null equals null and differs from any number) and ``largest_change`` (between two numbers in a row). A
    release's value is its largest; repeats collapse before the only shuffle, and a key keeps one value for each
    release.
    """
    listed = manifest.select(F.col("release_id").alias("source_file"), "published_on")
    order = F.struct(F.col("published_on").isNotNull().alias("listed"), "published_on", "source_file")
    key = [F.col("month"), F.col("office_code"), strip_outer_space("occupation_name").alias("occupation_name"), F.col("metric_name")]
    held = obs.join(listed, "source_file", "left").select(*key, F.struct(order.alias("release"), "value").alias("held"))
    sorted_values = held.groupBy(*OBSERVATION_KEY).agg(F.array_sort(F.collect_set("held")).alias("held"))
    # Nulls sort first, so a release's largest value is its last entry.
    last = F.filter("held", lambda one, i: ~one.release.eqNullSafe(F.get("held", i + 1).release))
    values = sorted_values.select(*OBSERVATION_KEY, F.transform(last, lambda one: one.value).alias("values")).filter(F.size("values") > 1)

    def steps(change):
        return F.transform(F.sequence(F.lit(1), F.size("values") - 1), lambda i: change(F.get("values", i - 1), F.get("values", i)))

    return values.select(
        *OBSERVATION_KEY, F.size("values").cast("long").alias("release_count"), F.get("values", F.lit(0)).alias("first_value"),
        F.element_at("values", -1).alias("last_value"),
        F.size(F.filter(steps(lambda old, new: ~old.eqNullSafe(new)), lambda changed: changed)).cast("long").alias("revision_count"),
        F.array_max(steps(lambda old, new: F.abs(new - old))).alias("largest_change"),
    )
