"""Document fingerprints whose agreement estimates weighted similarity.

A text is a bag of word pairs, each weighted by how often it occurs. Consistent
weighted sampling (Ioffe, "Improved Consistent Sampling, Weighted Minhash and
L1 Sketching", 2010) draws one pair for each sample: every term has two gamma
variables and a uniform one, fixed for all texts, from which the term's weight
gives a race time, and the first term wins. Two texts draw the same winner with
a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.

A term is the 64-bit hash of its pair, and its variables are computed from that
hash and the sample, so long texts with different words stay apart. The three
variables are built from three exponential ones, the first of which is the race
time at weight 1. Most pairs occur once and need no more than that one's order.

Equal texts have equal fingerprints. A null or empty text has a fingerprint of
zeros. A text of one word has that word as its only term.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.llm.rows import map_text

SAMPLES = 64
# Terms whose variables are computed at a time.
CHUNK = 2048
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HALF = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers whose upper bits depend on all bits."""
    x = x * _MIX[0]
    x ^= x >> _HALF
    x *= _MIX[1]
    return x


def _exponential(x: np.ndarray) -> np.ndarray:
    """Exponential variables of mean 1 that grow with the hashes ``x``."""
    return -np.log1p(-((x >> np.uint64(11)) + 0.5) / (1 << 53))


_SALTS = _mixed(np.arange(1, SAMPLES + 3, dtype=np.uint64) * _PAIR)
_SALTS ^= _SALTS >> _HALF


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    up, down = np.full(size, _PAIR), np.full(size, np.uint64(pow(int(_PAIR), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word pairs of a UTF-8 text, and how often each occurs."""
    letters = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff((letters == 32) | ((letters >= 9) & (letters <= 13))))
    # Hash of each word: a polynomial in its bytes, from running sums.
    up, down = _powers(1 << max(16, len(letters).bit_length()))
    sums = np.cumsum(letters * up[: len(letters)])
    starts, ends = edges[::2], edges[1::2]
    hashes = (sums[ends] - sums[starts]) * down[starts] * _PAIR
    hashes ^= hashes >> np.uint64(32)
    if len(hashes) > 1:
        hashes = (hashes[:-1] * _PAIR) ^ hashes[1:]
    return np.unique(hashes, return_counts=True)


def _draws(some: np.ndarray) -> np.ndarray:
    """A hash for every sample (row) and term."""
    some = _mixed(some)
    some ^= some >> _HALF
    return _mixed(some ^ _SALTS[:SAMPLES, None])


def fingerprint(text: bytes) -> str:
    """``SAMPLES`` winners of four hexadecimal digits each."""
    hashes, weights = terms(text)
    if not len(hashes):
        return "0" * (4 * SAMPLES)
    every = np.arange(SAMPLES)
    best = np.full(SAMPLES, np.inf)
    winner = np.zeros(SAMPLES, dtype=np.uint64)
    level = np.zeros(SAMPLES, dtype=np.uint64)
    once, more = hashes[weights == 1], weights > 1
    for start in range(0, len(once), CHUNK):
        some = once[start : start + CHUNK]
        draws = _draws(some)
        first = draws.argmin(axis=1)
        time = _exponential(draws[every, first])
        ahead = time < best
        best, winner = np.where(ahead, time, best), np.where(ahead, some[first], winner)
    hashes, log_weights = hashes[more], np.log(weights[more])
    for start in range(0, len(hashes), CHUNK):
        some = hashes[start : start + CHUNK]
        draws = _draws(some)
        single = _exponential(draws)
        draws ^= draws >> _HALF
        # With Ioffe's names: single = c exp(r (b - 1)), shift = r b, and c = single + rest.
        shift, rest = (_exponential(_mixed(draws ^ salt)) for salt in _SALTS[SAMPLES:])
        r = shift + np.log1p(rest / single)
        steps = np.floor((log_weights[start : start + CHUNK] + shift) / r)
        times = single * np.exp(-r * steps)
        first = times.argmin(axis=1)
        time = times[every, first]
        ahead = time < best
        best, winner = np.where(ahead, time, best), np.where(ahead, some[first], winner)
        level = np.where(ahead, steps[every, first].astype(np.uint64), level)
    mixed = _mixed(winner ^ (level * _PAIR)) >> np.uint64(48)
    return mixed.astype(">u2").tobytes().hex()


_recent: dict[bytes, str] = {}


def _remembered(text: bytes) -> str:
    """The fingerprint, kept for a while for copies of the text."""
    key = xxhash.xxh3_128_digest(text)
    if key not in _recent:
        if len(_recent) >= 50_000:
            _recent.clear()
        _recent[key] = fingerprint(text)
    return _recent[key]


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of a text column."""
    return map_text(_remembered, T.StringType(), text)


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree, 0 to 1."""
    same = [(F.substring(a, i, 4) == F.substring(b, i, 4)).cast("int") for i in range(1, 4 * SAMPLES, 4)]
    return sum(same[1:], same[0]) / SAMPLES


def with_successor(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: every document and the one with the next id.

    The last document is followed by the first; null ids come last and a
    single document follows itself. Rows are dealt out by ranges of ids; the
    first document of a range also goes to the end of the range before it, so
    no task needs another's rows and none sees them all.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("at"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    # One row with at most as many ids as there are partitions.
    low, cuts = rows.agg(F.min("at"), F.percentile_approx("at", shares, 100 * parts)).first()
    cuts = sorted(set(cuts or []) - {low})
    part = F.lit(0)
    if cuts:
        part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("at")))
    # A range's first document once more, behind all of the range before.
    ahead = F.when(F.col("at") == F.lit(low), F.lit(len(cuts))).when(F.col("at").isin(*cuts), part - 1)
    places = F.array(F.struct(part.alias("part"), F.lit(0).alias("ahead")), F.struct(ahead.alias("part"), F.lit(1).alias("ahead")))
    dealt = (
        rows.select("doc_id", "text", "at", F.inline(places)).where("part IS NOT NULL")
        .repartitionById(len(cuts) + 1, "part")
        .sortWithinPartitions("ahead", "at", F.xxhash64("text"))
        .select("doc_id", "text", "ahead")
    )

    def follow(batches):
        waiting = None
        for batch in batches:
            ids, texts, ahead = batch.columns
            if waiting is not None:
                ids = pa.concat_arrays([waiting[0], ids])
                texts = pa.concat_arrays([waiting[1], texts])
                ahead = pa.concat_arrays([waiting[2], ahead])
            count = len(ids) - 1
            if count >= 0:
                real = pa.array(ahead.to_numpy()[:count] == 0)
                pairs = pa.RecordBatch.from_arrays([ids[:count], texts[:count], texts[1:]], ["doc_id", "text", "next_text"])
                yield pairs.filter(real)
                waiting = [ids[count:], texts[count:], ahead[count:]]

    return dealt.mapInArrow(follow, f"doc_id {dict(docs.dtypes)['doc_id']}, text string, next_text string")
