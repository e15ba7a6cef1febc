"""Removing passages that already stand in an earlier document.

A window is a run of ``WINDOW`` words. A word goes if a window over it also
starts in a document with a smaller id, judged on the input as it is.

Hashing every window would move far more data than the text. Instead shorter
windows are hashed, only where they start at a place that lies in a difference
cover modulo ``PERIOD``. For any two places such a cover has a shift below the
period that brings both into the cover, so two equal passages always have an
aligned anchor in common. Only around anchors that two different texts share
is the match extended: all full windows there are hashed (128 bits) and the
smallest document of each is found.

Both searches settle within a batch what can be settled there and send on at
most two rows of a hash, so a passage found in a third of all documents is no
hot key. Nor is a line that one text repeats: only its first place travels, and
the others are found again where the text is at hand. Exact copies of a text are
found by its digest and never compared.

Null and empty texts have no words. Documents without an id count as the last
ones. Rows with equal id and text get equal results. Other columns stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.session import RunState, materialize

WINDOW = 50
PERIOD = 31
# Differences of these six places give every number modulo 31.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1
LAST_ID = (1 << 63) - 1

_SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def window_hashes(words: np.ndarray, size: int, spread: int = _SPREAD[0]) -> np.ndarray:
    """Hash of every run of ``size`` words, from the words' own hashes.

    A polynomial modulo 2^64 taken from running sums: the odd base has an
    inverse, which moves each run to the same place.
    """
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    up = np.full(len(words), spread, dtype=np.uint64)
    down = np.full(len(words) - size + 1, pow(spread, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(up))])
    found = (sums[size:] - sums[:-size]) * np.cumprod(down)
    return (found ^ (found >> np.uint64(29))) * np.uint64(_SPREAD[1])


def first_places(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Of ``places``, the first for each different hash."""
    return places[np.unique(hashes[places], return_index=True)[1]]


def equal_places(hashes: np.ndarray, places: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Those of ``places`` whose hash one of the places ``of`` has."""
    return places[np.isin(hashes[places], hashes[of])]


def _cover_places(count: int) -> np.ndarray:
    places = np.arange(count)
    return places[np.isin(places % PERIOD, COVER)]


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def _in_runs(settle: Callable[[np.ndarray], np.ndarray], names: list[str]):
    """Apply ``settle`` to rows sorted by their first column, never cutting a run of it."""

    def over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if rows.shape[1] else 0
            kept = rows[:, whole:]
            yield _batch(names, *settle(rows[:, :whole]))
        if kept is not None:
            yield _batch(names, *settle(kept))

    return over


# ----------------------------------------------------------- shared anchors


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Number of the run of equal keys that each sorted row is in."""
    new = np.zeros(len(keys[0]), dtype=bool)
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.cumsum(new)


def _anchors_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, digest, place``; place -1 marks a text that others share the key with.

    Rows whose anchor another text of the batch shares are settled: they go on
    under a key of their own with two marks of it, which settles them again.
    """
    for batch in batches:
        found, done = [], set()
        for digest, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if digest in done:  # an exact copy has the same anchors
                continue
            done.add(digest)
            words = (text.as_py() or b"").split()
            if len(words) < WINDOW:
                continue
            hashes = window_hashes(_hashes(words), ANCHOR)
            places = first_places(hashes, _cover_places(len(hashes)))
            found.append((hashes[places].view(np.int64), np.full(len(places), digest), places))
        if not found:
            continue
        key, digest, place = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((digest, key))
        key, digest, place = key[order], digest[order], place[order]
        run = _runs(key)
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        ends = np.append(starts[1:], len(run)) - 1
        shared = (digest[starts] != digest[ends])[run]
        marks = np.concatenate([starts[shared[starts]], ends[shared[starts]]])
        yield _batch(
            ["key", "digest", "place", "settled"],
            np.concatenate([np.where(shared, digest ^ place, key), key[marks]]),
            np.concatenate([digest, digest[marks]]),
            np.concatenate([place, np.full(len(marks), -1)]),
            np.concatenate([shared, np.zeros(len(marks), dtype=bool)]).astype(np.int64),
        )


def _shared(rows: np.ndarray) -> np.ndarray:
    """``digest, place`` of the anchors that are settled or have two texts."""
    key, digest, place, settled = rows
    if not len(key):
        return rows[1:3]
    run = _runs(key)
    open_digest = np.where(settled == 0, digest, LAST_ID)
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    low = np.minimum.reduceat(open_digest, starts)
    high = np.maximum.reduceat(np.where(settled == 0, digest, -LAST_ID - 1), starts)
    take = (place >= 0) & ((settled == 1) | (low < high)[run])
    return rows[1:3, take]


# ------------------------------------------------------------- full windows


def _windows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, check, doc, digest, place, settled`` of the windows around shared anchors."""
    for batch in batches:
        found = []
        ids, digests = (batch.column(i).to_pylist() for i in (0, 1))
        for doc, digest, text, anchors in zip(ids, digests, batch.column(2), batch.column(3), strict=True):
            words = _hashes((text.as_py() or b"").split())
            count = len(words) - WINDOW + 1
            if count <= 0:
                continue
            near = np.zeros(count + PERIOD + 1, dtype=np.int64)
            hashes = window_hashes(words, ANCHOR)
            at = equal_places(hashes, _cover_places(len(hashes)), anchors.values.to_numpy(zero_copy_only=False))
            np.add.at(near, np.maximum(at - (WINDOW - ANCHOR), 0), 1)
            np.add.at(near, np.minimum(at + 1, count), -1)
            hashes = [window_hashes(words, WINDOW, s) for s in _SPREAD]
            places = first_places(hashes[0], np.flatnonzero(np.cumsum(near)[:count]))
            key, check = (h[places].view(np.int64) for h in hashes)
            found.append((key, check, np.full(len(places), doc), np.full(len(places), digest), places))
        if not found:
            continue
        rows = np.stack([np.concatenate(x) for x in zip(*found, strict=True)])
        rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
        later = _later(rows)
        # Settled rows have no need to meet their key again.
        rows[0] = np.where(later, rows[3] ^ rows[4], rows[0])
        yield _batch(["key", "check", "doc", "digest", "place", "settled"], *rows, later.astype(np.int64))


def _later(rows: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same window; rows sorted by key, check, doc."""
    run = _runs(rows[0], rows[1])
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    return rows[2] > rows[2][starts][run]


def _repeated(rows: np.ndarray) -> np.ndarray:
    """``doc, digest, place`` of the windows that a smaller document has too."""
    settled = rows[:, rows[5] == 1]
    rows = rows[:, rows[5] == 0]
    rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
    return np.concatenate([settled[2:5], rows[2:5, _later(rows)] if rows.shape[1] else rows[2:5]], axis=1)


# ------------------------------------------------------------------ removal


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts, removed = [], [], []
        for text, copied, places in zip(*batch.columns[-3:], strict=True):
            words = (text.as_py() or b"").split()
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if copied.as_py() and len(words) >= WINDOW:
                gone[0] = 1
            elif places.is_valid:
                hashes = window_hashes(_hashes(words), WINDOW)
                at = equal_places(hashes, np.arange(len(hashes)), places.values.to_numpy(zero_copy_only=False))
                np.add.at(gone, at, 1)
                np.add.at(gone, at + WINDOW, -1)
            stay = np.cumsum(gone)[:-1] == 0
            left = words if stay.all() else [w for w, s in zip(words, stay, strict=True) if s]
            kept.append(b" ".join(left).decode())
            counts.append(len(words))
            removed.append(len(words) - len(left))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-3], pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            [*batch.schema.names[:-3], "kept_text", "n_words", "n_removed"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept_text, n_words, n_removed`` for every row of ``docs``."""
    state = RunState(docs.sparkSession, "passages")
    named = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ).withColumn("digest", F.xxhash64("text"))
    texts = state.keep(named.select("doc", "digest", F.crc32("text").alias("crc")))
    firsts = state.keep(texts.groupBy("digest", "crc").agg(F.min("doc").alias("first")))
    anchors = named.select("digest", "text").mapInArrow(_anchors_of, "key bigint, digest bigint, place bigint, settled bigint")
    shared = anchors.repartition("key").sortWithinPartitions("key").mapInArrow(
        _in_runs(_shared, ["digest", "place"]), "digest bigint, place bigint"
    )
    shared = state.keep(shared.groupBy("digest").agg(F.collect_set("place").alias("places")))
    shared = state.keep(shared.join(firsts, "digest").groupBy(F.col("first").alias("doc"), "digest").agg(F.first("places").alias("places")))
    around = named.join(shared, ["doc", "digest"]).select("doc", "digest", "text", "places")
    windows = around.mapInArrow(_windows_of, "key bigint, check bigint, doc bigint, digest bigint, place bigint, settled bigint")
    repeats = windows.repartition("key").sortWithinPartitions("key").mapInArrow(
        _in_runs(_repeated, ["doc", "digest", "place"]), "doc bigint, digest bigint, place bigint"
    )
    # Different texts can have one id, or none, so places belong to both.
    repeats = repeats.groupBy("doc", "digest").agg(F.collect_set("place").alias("places"))
    copies = texts.join(firsts, ["digest", "crc"]).where("first < doc").select("doc", "digest").distinct()
    fates = copies.select("doc", "digest", F.lit(True).alias("copied"), F.lit(None).cast("array<bigint>").alias("places"))
    fates, _ = materialize(fates.unionByName(repeats.withColumn("copied", F.lit(False))), "fates")
    state.release_all_but(0)
    marked = named.join(fates, ["doc", "digest"], "left").select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "places")
    kind = dict(docs.dtypes)["doc_id"]
    return marked.mapInArrow(_cut, f"doc_id {kind}, kept_text string, n_words bigint, n_removed bigint")
