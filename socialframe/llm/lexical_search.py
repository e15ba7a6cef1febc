"""Ranked lexical search turned around: documents stream past a set of items.

The usual search keeps an index of all documents and looks items up in it. Here
the items are few and the documents many, so the index is built over the terms
of the items, sent to every task, and each document's term counts are looked up
in it. A task keeps the best ``k`` documents of every item in a bounded heap;
the heaps of all tasks are merged at the end. Two passes read the documents:
one counts how many of them hold each of the items' terms, one scores.

A term is a run of letters, digits and non-ASCII characters, with A-Z in lower
case. Scores are whole numbers, so their order does not depend on how documents
are dealt to tasks:

    weight of a term  w = floor(1000 * ln((2N + 2) / (2 df + 1)))
    length norm       m = 25 + (75 * n * N) div L
    score of a text   sum of w * ((10^9 tf) div (1000 tf + 8 m))

over the item's terms, repeats included, with N texts that have terms, L terms
in all and n terms in the text.

Items are taken in blocks whose texts have ``BLOCK_BYTES`` at most (one item at
least), so the index stays small however many items there are; every block is
another pass over the documents.

Defined results: null and empty texts match nothing and do not count in N.
Items without terms, and items that no document matches, have no rows. Equal
scores rank by ascending id, documents without an id last. Every row of the
documents is ranked by itself, also rows with equal ids; equal rows of the items
are one item. Other columns of either table are not read.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
# Scores held at a time while texts are compared with a block of items.
SCORES_HELD = 1 << 20
LAST_ID = (1 << 63) - 1

# ASCII letters in lower case and digits; other ASCII becomes a space.
_TERMS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return (text or b"").translate(_TERMS).split()


@dataclass(frozen=True)
class ItemIndex:
    """For each term the items that hold it, and how often.

    Term ``t`` has the entries ``starts[t]`` to ``starts[t + 1]`` of ``items``
    and ``repeats``.
    """

    vocabulary: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int

    @classmethod
    def of(cls, texts: list[bytes]) -> ItemIndex:
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, n in Counter(terms(text)).items():
                postings.setdefault(term, []).append((item, n))
        sizes = [len(p) for p in postings.values()]
        entries = np.array([e for p in postings.values() for e in p], dtype=np.int64).reshape(-1, 2)
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return cls({t: i for i, t in enumerate(postings)}, starts, entries[:, 0], entries[:, 1], len(texts))

    def lookup(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their counts in it."""
        counts = Counter(words)
        known = counts.keys() & self.vocabulary.keys()
        return (
            np.fromiter((self.vocabulary[t] for t in known), dtype=np.int64, count=len(known)),
            np.fromiter((counts[t] for t in known), dtype=np.int64, count=len(known)),
        )


@dataclass(frozen=True)
class CorpusCounts:
    """Texts with terms, terms in all, and texts holding each term of an index."""

    n_texts: int
    n_terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        total = 2 * self.n_texts + 2
        return np.array([math.floor(1000 * math.log(total / (2 * int(df) + 1))) for df in self.holding], dtype=np.int64)


def count_corpus(docs: DataFrame, index) -> CorpusCounts:
    """Counts over all ``docs`` for a broadcast ``ItemIndex``; one small row per term returns."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        holding = np.zeros(len(known.vocabulary), dtype=np.int64)
        n_texts = n_terms = 0
        for batch in batches:
            for text in batch.column(0):
                words = terms(text.as_py())
                if words:
                    n_texts += 1
                    n_terms += len(words)
                    holding[known.lookup(words)[0]] += 1
        met = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(met, [-1, -2])), pa.array(np.append(holding[met], [n_texts, n_terms]))], ["term", "n"]
        )

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "term bigint, n bigint")
    total = {r[0]: r[1] for r in parts.groupBy("term").agg(F.sum("n")).collect()}
    holding = np.array([total.get(t, 0) for t in range(len(index.value.vocabulary))], dtype=np.int64)
    return CorpusCounts(total.get(-1, 0), total.get(-2, 0), holding)


class BestTexts:
    """The ``k`` best scored texts of every item, in bounded heaps."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, dtype=np.int64)

    def update(self, ids: list[int], scores: np.ndarray) -> None:
        """Take in the scores of some texts, one row each."""
        for row, item in zip(*np.nonzero(scores >= self.least), strict=True):
            heap, entry = self.heaps[item], (int(scores[row, item]), -ids[row])
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]

    def rows(self) -> tuple[np.ndarray, ...]:
        """Item, text id and score of all entries."""
        found = [(item, -entry[1], entry[0]) for item, heap in enumerate(self.heaps) for entry in heap]
        return tuple(np.array(found, dtype=np.int64).reshape(-1, 3).T)


def _search_block(docs: DataFrame, texts: list[bytes], k: int) -> DataFrame:
    """``item, doc, score``: the best ``k`` rows of every task for each item."""
    context = docs.sparkSession.sparkContext
    index = context.broadcast(ItemIndex.of(texts))
    counts = count_corpus(docs, index)
    weights, n_texts, n_terms = counts.weights(), counts.n_texts, max(counts.n_terms, 1)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        best = BestTexts(known.n_items, k)
        most = max(1, SCORES_HELD // max(known.n_items, 1))
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                some = batch.slice(start, most)
                scores = np.zeros((some.num_rows, known.n_items), dtype=np.int64)
                for row, text in zip(scores, some.column(1), strict=True):
                    words = terms(text.as_py())
                    term, tf = known.lookup(words)
                    if not len(term):
                        continue
                    norm = 25 + 75 * len(words) * n_texts // n_terms
                    share = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
                    sizes = known.starts[term + 1] - known.starts[term]
                    at = np.arange(sizes.sum()) + np.repeat(known.starts[term] - np.cumsum(sizes) + sizes, sizes)
                    np.add.at(row, known.items[at], np.repeat(share, sizes) * known.repeats[at])
                best.update(some.column(0).to_pylist(), scores)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.rows()], ["item", "doc", "score"])

    named = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)), F.col("text").cast("binary"))
    return named.mapInArrow(score, "item bigint, doc bigint, score bigint")


def search_items(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` (doc_id, text)
    for each of ``items`` (item_id, text), best first and above 0."""
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType
    schema = f"item bigint, item_id {kind.simpleString()}"
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")

    def ranked(block: list) -> DataFrame:
        found = _search_block(docs, [bytes(r.text or b"") for r in block], k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], schema)
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # The names belong to one block, whose size is bounded.
        return best.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.nullif("doc", F.lit(LAST_ID)).alias("doc_id"), "score"
        )

    results, block, held = [], [], 0
    for item in items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        size = len(item.text or b"")
        if block and held + size > BLOCK_BYTES:
            results.append(ranked(block))
            block, held = [], 0
        block.append(item)
        held += size
    if block or not results:
        results.append(ranked(block))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
