"""Packing tokenised documents into training windows of fixed length.

A document becomes its token ids and an end id. Whole windows are cut off
first; the remainders are packed by solving for a mix of recipes. A recipe is
a combination of at most three remainder lengths (in steps of ``window / 256``
tokens) that fills a window. Non-negative least squares finds how often to
repeat each recipe so that together they use up the histogram of remainders;
the counts are rounded, and what is left over is packed greedily, best fit
first. Windows that stay clearly underfull are joined and cut anew, and their
last tokens are cut at powers of two, which need no padding.

Each task packs its own documents in blocks of ``BLOCK_TOKENS`` tokens. So no
token is ever shuffled, memory stays bounded whatever the length histogram
looks like, and a lost task repeats only its own part.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TOKENS = 8_000_000
STEPS = 256
# A greedily filled window with more free tokens than window / LOOSE is cut anew.
LOOSE = 64
# Words, and pieces of words, whose ids a worker remembers (about 200 bytes each).
CACHED_WORDS = 500_000
CACHED_PIECES = 500_000
# Words with characters beyond the Latin letters are left to the tokenizer.
LATIN_END = "\u024f"

PIECE_SCHEMA = (
    "{id} {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


# ------------------------------------------------------------------ recipes


@lru_cache(maxsize=4)
def recipes(steps: int) -> np.ndarray:
    """All combinations of one to three lengths 1..steps that sum to ``steps``.

    Rows are in falling order and padded with zeros.
    """
    found = [
        (a, b, steps - a - b)
        for a in range(steps, 0, -1)
        for b in range(min(a, steps - a), -1, -1)
        if steps - a - b <= b
    ]
    return np.array(found, dtype=np.int64)


def repeat_counts(mixes: np.ndarray, histogram: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """Non-negative repeats ``x`` minimising ``|| sum_j x_j mix_j - histogram ||``.

    ``histogram[s]`` counts the remainders of length ``s``; entry 0 is unused.
    Active-set method: the recipe with the steepest gradient joins, and the
    least-squares solution over the joined recipes is clipped back to the
    feasible region until all of its repeats are positive.
    """
    wanted = histogram.astype(float).copy()
    wanted[0] = 0.0
    columns = np.zeros((len(wanted), 0))
    chosen: list[int] = []
    x = np.zeros(0)
    left = wanted.copy()
    for _ in range(3 * len(wanted)):
        slope = left[mixes].sum(axis=1)
        slope[chosen] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= tolerance * max(1.0, wanted.max()):
            break
        column = np.bincount(mixes[best], minlength=len(wanted)).astype(float)
        column[0] = 0.0
        chosen.append(best)
        columns, x = np.column_stack([columns, column]), np.append(x, 0.0)
        while True:
            gram = columns.T @ columns
            gram[np.diag_indices_from(gram)] += 1e-9
            target = np.linalg.solve(gram, columns.T @ wanted)
            if target.min(initial=1.0) > 0:
                x = target
                break
            low = target <= 0
            reach = np.min(x[low] / np.maximum(x[low] - target[low], 1e-300))
            x = x + reach * (target - x)
            keep = x > 1e-9
            if keep.all():
                keep[np.argmin(np.where(low, x, np.inf))] = False
            chosen, columns, x = [c for c, k in zip(chosen, keep, strict=True) if k], columns[:, keep], x[keep]
        left = wanted - columns @ x
        left[0] = 0.0
    out = np.zeros(len(mixes))
    out[chosen] = x
    return out


def pack_remainders(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[list[int]]]:
    """Groups of positions of ``lengths`` that each fit a window, each in one group.

    Returns the well-filled groups and the loose ones.
    """
    step = -(-window // STEPS)
    steps = -(-window // step)
    size = -(-lengths // step)
    stock: list[list[int]] = [[] for _ in range(steps + 1)]
    for i in np.argsort(-lengths, kind="stable"):
        stock[size[i]].append(int(i))
    groups = []
    if steps * step == window and len(lengths):
        mixes = recipes(steps)
        repeats = repeat_counts(mixes, np.bincount(size, minlength=steps + 1))
        for j in np.argsort(-repeats, kind="stable"):
            times = int(repeats[j] + 0.5)
            if not times:
                break
            need = np.bincount(mixes[j][mixes[j] > 0])
            times = min(times, *(len(stock[s]) // n for s, n in enumerate(need) if n))
            groups += [[stock[s].pop() for s in mixes[j] if s] for _ in range(times)]
    # Best fit, longest first: open windows are kept by their free space.
    room: list[list[list[int]]] = [[] for _ in range(window + 1)]
    open_rooms = np.zeros(window + 1, dtype=bool)
    for i in (i for same in reversed(stock) for i in same):
        n = int(lengths[i])
        fit = n + int(np.argmax(open_rooms[n:]))
        free = fit if open_rooms[fit] else window
        group = room[free].pop() if open_rooms[free] else []
        open_rooms[free] = bool(room[free])
        group.append(i)
        room[free - n].append(group)
        open_rooms[free - n] = True
    tight = window // LOOSE
    groups += [g for free in room[: tight + 1] for g in free]
    return groups, [g for free in room[tight + 1 :] for g in free]


# ------------------------------------------------------------------- tokens

# Python splits words at these separators, tokenizers don't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextIds:
    """Token ids of texts, remembering the ids of the pieces a text splits into.

    A lower-casing byte-level tokenizer splits its text by a pattern before it
    merges anything, so equal pieces have equal ids wherever they stand. The
    pattern is taken from the tokenizer's own file. Words that hold a special
    token's string or other than Latin letters, and all texts of a tokenizer
    of another build, are encoded by the tokenizer itself.
    """

    BUILD = (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"])

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            build = json.load(f)
        steps = [(build.get("normalizer") or {}).get("normalizers", []), (build.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        self.pieces = None
        if tuple([x["type"] for x in part] for part in steps) == self.BUILD and steps[1][0]["invert"]:
            self.pieces = regex.compile(steps[1][0]["pattern"]["Regex"])
        self.special = [t["content"] for t in build.get("added_tokens", [])]
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            letters = piece
            if not (piece.isascii() and piece.isprintable()):
                letters = piece.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned little-endian 32-bit integers."""
        if self.pieces is None or _NOT_SPACE.search(text):
            return self._whole(text)
        words, known = text.split(), self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4")

    def _word(self, word: str) -> bytes:
        if max(word) <= LATIN_END:
            # One run of letters, perhaps with a mark behind it, needs no pattern.
            low = word.lower()
            if low.isalpha():
                return self._piece(low)
            if low[-1] in ".," and low[:-1].isalpha():
                return self._piece(low[:-1]) + self._piece(low[-1])
            if not any(s in word for s in self.special):
                low = unicodedata.normalize("NFC", word).lower()
                return b"".join(map(self._piece, self.pieces.findall(low)))
        return self._whole(word).tobytes()


# ------------------------------------------------------------------- pieces


class _Block:
    """Documents of one task that are packed together."""

    def __init__(self, window: int):
        self.window = window
        self.tokens = 0
        self.keys: list = []
        self.texts: list[np.ndarray] = []

    def add(self, key, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.texts.append(ids)
        self.tokens += len(ids)

    def sequences(self) -> Iterator[list[tuple[int, int, int]]]:
        """Each sequence as its parts (document, start, length) in order."""
        window = self.window
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        for i in np.flatnonzero(sizes >= window):
            for start in range(0, int(sizes[i]) // window * window, window):
                yield [(int(i), start, window)]
        owners = np.flatnonzero(sizes % window)
        lengths = sizes[owners] % window
        groups, loose = pack_remainders(lengths, window)
        part = [(int(i), int(n - r), int(r)) for i, n, r in zip(owners, sizes[owners], lengths, strict=True)]
        for group in groups:
            yield [part[i] for i in group]
        yield from self._recut([part[i] for group in loose for i in group])

    def _recut(self, parts: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
        """Fill whole windows in turn, then ever smaller powers of two."""
        left = sum(n for _, _, n in parts)
        parts = parts[::-1]
        while left:
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                i, start, n = parts.pop()
                if n > room:
                    parts.append((i, start + room, n - room))
                    n = room
                sequence.append((i, start, n))
                room -= n
            yield sequence

    def rows(self, first_id: int) -> Iterator[tuple]:
        for number, sequence in enumerate(self.sequences(), first_id):
            offset = 0
            for i, start, n in sequence:
                ids = self.texts[i]
                yield self.keys[i], start, n, ids[start : start + n].tobytes(), len(ids), number, offset
                offset += n


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Token pieces of all documents with their places in training sequences.

    ``tokenizer`` is the path of a tokenizer file that the workers can open.
    One row per piece: ``key``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``, gapless from 0 in its sequence. Sequences
    hold at most ``window`` ids.

    A null or empty text is a document of the end id alone. Rows that share a
    key, null keys too, are packed as documents of their own. An empty table
    gives no pieces. Other columns are ignored.
    """
    kind = dict(docs.dtypes)[key]
    schema = PIECE_SCHEMA.format(id=f"`{key}`", kind=kind)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextIds(tokenizer)
        number = TaskContext.get().partitionId() << 40
        end = np.array([end_id], dtype="<u4")
        block = _Block(window)

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number, block
            rows = []
            for row in block.rows(number):
                rows.append(row)
                if len(rows) >= 4096:
                    yield as_batch(rows)
                    rows = []
                number = row[5] + 1
            if rows:
                yield as_batch(rows)
            block = _Block(window)

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            for row_key, row_text in zip(*batch.columns, strict=True):
                block.add(row_key.as_py(), np.concatenate([encoder.encode(row_text.as_py() or ""), end]))
                if block.tokens >= BLOCK_TOKENS:
                    yield from flush()
        yield from flush()

    return docs.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
