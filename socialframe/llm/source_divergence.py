"""Which sources of a language use other words than the rest, and which words.

A byte table puts letters in lower case and blanks all separators in one pass,
``split`` cuts the terms and a counter per document gives their frequencies.
Counts are added up per batch before they leave a task, so a frequent word is a
few rows however often it occurs.

Each language keeps the terms that stand in at least ``LEAST_TEXTS`` of its
documents. A group is one source in one language; it and the language as a whole
give every kept term the probability, in billionths,

    p = 1 + floor(10^9 (count + 1) / (N + V))

with N counted terms and V kept ones. The divergence of p from q on one term is
``floor((p - q)^2 / q)``. Two parts are reported for each group: ``pair``, its
divergence from every other source of the language over all kept terms, and
``term``, the terms it uses more than the language does, by their divergence.

The pair part compares vectors: a task takes some terms of a language as a
matrix of terms by sources and sends on one sum for each two sources. So rows
grow with the pairs of sources that are reported, never with pairs per term.

Defined results: null text, language and source count as empty ones. A group
without terms still takes part; a language without kept terms has divergence 0
everywhere. Repeated rows count each time, an empty table gives an empty result,
and other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialframe.session import materialize

LEAST_TEXTS = 3
# Terms counted in a task before they are added up and sent on.
COUNTED_AT_ONCE = 500_000

# ASCII letters in lower case; other ASCII becomes a space, the rest stays.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def term_counts(text: bytes | None) -> Counter:
    """Every term of a UTF-8 text with its frequency."""
    return Counter((text or b"").translate(_LETTERS).split())


def _summed(owners: list[tuple[str, str, int]], words: list[bytes], counts: list[int]) -> pa.RecordBatch:
    """One row per language, source and term of some documents.

    ``owners`` holds each document's language, source and number of terms.
    """
    at = pa.array(np.repeat(np.arange(len(owners)), [n for _, _, n in owners]))
    lang, source = (pa.array([o[i] for o in owners], pa.string()).take(at) for i in (0, 1))
    rows = pa.table([lang, source, pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["lang", "source", "term", "n"])
    total = rows.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
    names = ["lang", "source", "term", "n_sum", "n_count"]
    columns = [pa.concat_arrays(total.column(name).chunks) for name in names]
    columns[2] = columns[2].cast(pa.string())
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "texts"])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, texts``, added up over runs of documents."""
    owners, words, counts = [], [], []
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            found = term_counts(text.as_py())
            words.extend(found)
            counts.extend(found.values())
            owners.append((lang.as_py(), source.as_py(), len(found)))
            if len(words) >= COUNTED_AT_ONCE:
                yield _summed(owners, words, counts)
                owners, words, counts = [], [], []
    if words:
        yield _summed(owners, words, counts)


def probability(count: Column, total: Column) -> Column:
    """Smoothed share of a term in billionths, exact for counts of any size."""
    billions = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", billions, total.cast("decimal(19,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, a, b, value``: for each two sources the sum over a run of terms."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        names, which = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False)
        for lang, name in enumerate(names):
            rows = batch.take(pa.array(np.flatnonzero(which == lang)))
            usual = np.array(rows.column("usual")[0].as_py(), dtype=np.int64)
            size = len(usual)
            # A matrix holds some million numbers, whatever the number of sources.
            step = max(1, (1 << 22) // size)
            for start in range(0, rows.num_rows, step):
                some = rows.slice(start, step)
                shares = np.tile(usual, (some.num_rows, 1))
                at, p = some.column("at"), some.column("p")
                owner = np.repeat(np.arange(some.num_rows), at.value_lengths().to_numpy(zero_copy_only=False))
                shares[owner, at.flatten().to_numpy()] = p.flatten().to_numpy()
                for b in range(size):
                    q = shares[:, b : b + 1]
                    value = ((shares - q) ** 2 // q).sum(axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * size), pa.array(np.arange(size)), pa.array(np.full(size, b)), pa.array(value)],
                        ["lang", "a", "b", "value"],
                    )


def audit_sources(docs: DataFrame, most_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` over all ``docs`` (lang, source, text).

    In part ``pair`` the item is another source of the language, in part
    ``term`` one of the ``most_terms`` terms that mark the source most. Ranks
    start at 1 for the largest value; equal values rank by item.
    """
    named = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.col("text").cast("binary").alias("text"),
    )
    found = named.mapInArrow(_counted, "lang string, source string, term string, n bigint, texts bigint")
    found, _ = materialize(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "terms")
    kept = found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("texts").alias("texts"))
    kept = kept.where(F.col("texts") >= LEAST_TEXTS).select("lang", "term", "lang_n")
    counts, _ = materialize(found.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-terms")

    # One row per source and language: its number within the language and totals.
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("n_kept"))
    groups = named.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    lang = Window.partitionBy("lang")
    groups, _ = materialize(
        groups.select(
            "lang", "source", (F.row_number().over(lang.orderBy("source")) - 1).alias("at"),
            (F.col("n") + F.col("n_kept")).alias("total"), (F.sum("n").over(lang) + F.col("n_kept")).alias("lang_total"),
        ),
        "groups",
    )

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total")))
    usual = groups.where("total > 0").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("at", probability(F.lit(0), F.col("total")).alias("p")))).alias("usual")
    )
    vectors = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("at", "p")).alias("used")).join(usual, "lang")
    sums = vectors.select("lang", F.col("usual.p").alias("usual"), F.col("used.at").alias("at"), F.col("used.p").alias("p"))
    sums = sums.mapInArrow(_pair_sums, "lang string, a bigint, b bigint, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("at").alias("b"))
    pairs = groups.withColumnRenamed("at", "a").join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    shares = shares.withColumn("q", probability(F.col("lang_n"), F.col("lang_total"))).where("p > q")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    )
