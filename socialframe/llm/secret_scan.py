"""Finding credentials in text without running every pattern everywhere.

An Aho-Corasick automaton reports the places of a few keywords in one pass
over the text. Only there is the keyword's regular expression tried, anchored
at the hit. Tokens that carry a checksum are reported when it is right. Runs
of hexadecimal digits have no keyword of their own: the text is mapped to
digit marks first, in which a long enough run of marks is the keyword.

Kinds of spans: ``assign`` (a value assigned to a name such as password),
``access`` (cloud access key ids), ``hex`` (long hexadecimal runs) and
``checked`` (tokens with an embedded CRC-32). Spans of one kind never overlap,
those of different kinds may. Positions count code points.

A null or empty text has no spans. Rows are judged one by one, so repeated
rows give equal results; other columns pass through.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.llm.rows import map_text

KINDS = ("assign", "access", "hex", "checked")
SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
)
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 12, 18, 16
_ASSIGN = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
# Prefix, 30 random characters, then their CRC-32 as 6 base-62 digits.
_CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_MARKS = bytes(104 if chr(c) in "0123456789abcdef" else 32 for c in range(256))


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(value: bytes) -> bytes:
    """CRC-32 of ``value`` as six base-62 digits."""
    number, digits = crc32(value), bytearray()
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits.append(_DIGITS[digit])
    return bytes(reversed(digits))


def _matches(kind: str, raw: bytes, start: int) -> tuple[int, bool]:
    """End of the match of ``kind`` at ``start`` (0 without one) and whether it counts."""
    pattern = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}[kind]
    found = pattern.match(raw, start)
    if not found:
        return 0, False
    if kind == "assign":
        counts = len(found[1]) >= LEAST_VALUE
    elif kind == "access":
        counts = found.end() - start >= LEAST_ACCESS
    else:
        counts = checksum(found[1]) == found[2]
    return found.end(), counts


def find_spans(text: bytes) -> list[dict]:
    """All credential spans of a UTF-8 text by start, then in the order of KINDS."""
    # One byte for each code point: no pattern can match the replaced ones.
    raw = text if text.isascii() else text.decode().encode("ascii", "replace")
    spans = []
    reached = dict.fromkeys(_KEYWORDS, 0)
    for last, (kind, length) in _automaton().iter(raw.lower().decode("ascii")):
        start = last - length + 1
        if start >= reached[kind]:
            end, counts = _matches(kind, raw, start)
            reached[kind] = max(end, reached[kind])
            if counts:
                spans.append((start, KINDS.index(kind), end))
    marks, run = raw.translate(_MARKS), b"h" * LEAST_HEX
    start = marks.find(run)
    while start >= 0:
        end = _HEX.match(raw, start).end()
        spans.append((start, KINDS.index("hex"), end))
        start = marks.find(run, end)
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)]


def scan_secrets(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """``docs`` with the credential spans of each whole text in a new column."""
    return docs.withColumn(into, map_text(find_spans, SPANS, F.col("text")))


def redact(text: bytes, mark: str = "[REDACTED]") -> str:
    """The text with every credential span, joined where they touch, replaced."""
    plain, out, reached = text.decode(), [], 0
    for span in find_spans(text):
        if span["start"] > reached or not out:
            out += [plain[reached : span["start"]], mark]
        reached = max(reached, span["end"])
    return "".join(out) + plain[reached:] if out else plain


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with credentials replaced in ``text``; null texts stay null."""
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), map_text(redact, T.StringType(), F.col("text"))))
