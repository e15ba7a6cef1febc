"""Mixing sources to target weights by repeating documents.

A source that should make up a larger share of the training text than it has
is repeated, one that should make up less is thinned out. Its repetition rate
is its target share over its actual share. A document's number of copies is a
Poisson variable with that mean, found by inverting the distribution at a
uniform number hashed from a seed and the document. So the choice is the same
in every run and task, needs no state, and hits the target on average. The
copies are then dealt to all partitions by a hash and sorted by another one,
which shuffles them globally.

A source without a target keeps its rate of 1; a null source is a source of its
own. Null and empty texts count with size 1. Rows with equal id and text get
equal counts. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialframe.session import materialize


def source_rates(docs: DataFrame, power: float) -> DataFrame:
    """``source, rate``: repetition that gives each source a share of ``size ** power``.

    A power of 1 leaves the mix as it is, 0 makes all sources equal. Sizes are
    characters; the expected size of the whole is kept.
    """
    size = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("double")
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size"))
    total = sizes.agg(F.sum("size").alias("all"), F.sum(F.pow("size", F.lit(power))).alias("tempered"))
    # One row of totals meets each source.
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", (F.pow("size", F.lit(power)) / F.col("tempered") * F.col("all") / F.col("size")).alias("rate")
    )


def _chance(*of: Column | str) -> Column:
    """The upper 53 bits of a hash as a number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def poisson_count(uniform: Column, rate: Column) -> Column:
    """The smallest n with P(X <= n) > uniform for a Poisson variable X of mean ``rate``.

    A rate above 50 is split into equal parts of at most 50, so that sums of
    probabilities stay exact. Each part has a count of its own, from a hash of
    ``uniform`` and its number; their sum is again a Poisson variable.
    """
    parts = F.greatest(F.ceil(rate / 50), F.lit(1)).cast("int")
    # exp(-50) * 50^n / n! is below 1e-15 from n = 120 on.
    terms = F.sequence(F.lit(0), F.lit(120))

    def part(mean: Column, i: Column) -> Column:
        own = F.when(i == 0, uniform).otherwise(_chance(uniform, i))
        return F.struct(mean.alias("mean"), own.alias("uniform"), F.exp(-mean).alias("none"))

    def count(p: Column) -> Column:
        def step(s: Column, n: Column) -> Column:
            chance = s.chance * p["mean"] / (n + 1)
            more = (s.below <= p.uniform).cast("int")
            return F.struct(chance.alias("chance"), (s.below + chance).alias("below"), (s["count"] + more).alias("count"))

        start = F.struct(p.none.alias("chance"), p.none.alias("below"), F.lit(0).alias("count"))
        return F.aggregate(terms, start, step, lambda s: s["count"])

    drawn = F.transform(F.transform(F.array_repeat(rate / parts, parts), part), count)
    return F.aggregate(drawn, F.lit(0), lambda a, b: a + b)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` repeated by their source's rate and shuffled globally.

    ``rates`` has one row per source. Columns of ``docs`` stay as they are.
    """
    rates, _ = materialize(rates.select("source", "rate"), "rates")
    # The whole row travels in one column, so its names can't clash with others.
    rated = docs.select(F.struct("*").alias("row")).join(rates, F.col("row.source").eqNullSafe(F.col("source")), "left")
    count = poisson_count(F.col("chance"), F.coalesce("rate", F.lit(1.0)))
    copies = (
        rated.withColumn("chance", _chance(F.lit(seed), "row.doc_id", "row.text")).withColumn("count", count).where("count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
        .select("row", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy", "chance").alias("place"))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")
