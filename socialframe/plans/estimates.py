"""Approximate statistics of the access log, computed in bounded memory.

These jobs trade an exact answer for a fixed-size summary per task: the
distinct counts use HLL sketches, the age quantiles a GK summary and the
heavy-hitter pages a frequent-items sketch (see ``operators.sketches`` for
the error each one guarantees). The stratified sample is exact in law:
every row is kept independently with the stratum's probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions import normalise_label
from socialframe.operators.accesses import distinct_accesses
from socialframe.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    bernoulli_sample,
    heavy_hitters,
    pair_key,
)
from socialframe.tables import load_table


def approx_distinct_pages_per_visitor(access_log: DataFrame) -> DataFrame:
    """Approximate distinct non-null pages per visitor (0 when all are null)."""
    return access_log.groupBy("by_who").agg(
        approx_distinct("what_page").cast("bigint").alias("approx_distinct_pages")
    )


def approx_distinct_visitors_per_page(access_log: DataFrame) -> DataFrame:
    """Approximate distinct visitors per non-null page."""
    return (
        access_log.where(F.col("what_page").isNotNull())
        .groupBy("what_page")
        .agg(approx_distinct("by_who").cast("bigint").alias("approx_visitors"))
    )


def approx_total_distinct(access_log: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row: approximate distinct visitors, pages and (visitor, page) pairs."""
    return access_log.agg(
        approx_distinct("by_who", lg_k).cast("bigint").alias("approx_visitors"),
        approx_distinct("what_page", lg_k).cast("bigint").alias("approx_pages"),
        approx_distinct(pair_key("by_who", "what_page"), lg_k).cast("bigint").alias("approx_pairs"),
    )


def approx_access_age_quantiles(access_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per page: exact access count and approximate median and 90th percentile age.

    Copies are removed first so a redelivered access does not weigh twice in
    the ranks; the dedup shuffles on ``access_id`` and so is evenly spread.
    """
    rows = distinct_accesses(
        access_log.where(F.col("what_page").isNotNull() & F.col("access_time").isNotNull()).select(
            "access_id", "what_page", "access_time"
        )
    )
    q = approx_quantiles("access_time", [0.5, 0.9], accuracy)
    return rows.groupBy("what_page").agg(
        F.count(F.lit(1)).alias("n_accesses"), q.alias("__q")
    ).select(
        "what_page",
        "n_accesses",
        F.col("__q")[0].cast("bigint").alias("p50_minutes"),
        F.col("__q")[1].cast("bigint").alias("p90_minutes"),
    )


def approx_heavy_hitter_pages(access_log: DataFrame, support: float = 0.001) -> DataFrame:
    """Pages taking at least ``support`` of all accesses with a page, every row counting."""
    return heavy_hitters(access_log, "what_page", support, count_alias="approx_accesses")


def sample_accesses_by_type(
    access_log: DataFrame, fraction: float = 0.01, seed: int = 42,
    fractions: dict[str | None, float] | None = None,
) -> DataFrame:
    """Stratified sample of distinct accesses by normalised access type.

    Each access is kept with its stratum's probability (``fractions`` by
    normalised type, else ``fraction``), decided by a hash of the seed and
    its ``access_id``. The decision is made before the dedup, so copies are
    kept together and only the sample is shuffled to remove them.
    """
    stratum = normalise_label("access_type")
    frac = F.lit(float(fraction))
    if fractions:
        expr = None
        for value, f in fractions.items():
            cond = stratum.isNull() if value is None else (stratum == F.lit(value))
            expr = (F.when(cond, F.lit(float(f))) if expr is None else expr.when(cond, F.lit(float(f))))
        frac = expr.otherwise(frac)
    kept = bernoulli_sample(access_log, "access_id", frac, seed)
    return distinct_accesses(kept)


# ------------------------------------------------- entry points over a folder


def _log(spark, folder):
    return load_table(spark, folder, "access_log")


def approx_distinct_pages_per_visitor_job(spark, folder):
    """Approximate distinct pages per visitor."""
    return approx_distinct_pages_per_visitor(_log(spark, folder))


def approx_distinct_visitors_per_page_job(spark, folder):
    """Approximate distinct visitors per page."""
    return approx_distinct_visitors_per_page(_log(spark, folder))


def approx_total_distinct_job(spark, folder):
    """Approximate whole-log distinct counts."""
    return approx_total_distinct(_log(spark, folder))


def approx_access_age_quantiles_job(spark, folder):
    """Approximate access-age quantiles per page."""
    return approx_access_age_quantiles(_log(spark, folder))


def approx_heavy_hitter_pages_job(spark, folder):
    """Pages with at least 0.1% of accesses."""
    return approx_heavy_hitter_pages(_log(spark, folder))


def sample_accesses_by_type_job(spark, folder, fraction=0.01, seed=42):
    """One-percent sample per access type."""
    return sample_accesses_by_type(_log(spark, folder), fraction, seed)
