"""The operators of this package over a folder of tables.

Each job reads ``documents.parquet`` of a folder, applies one operator to all
of its rows and returns the operator's result in a compact form: digests in
the place of texts, token ids and span lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm import (
    fingerprints,
    hilbert_shards,
    lexical_search,
    license_scan,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    set_sketch,
    simhash,
    source_divergence,
    substring_dedup,
    toxicity,
)
from socialframe.session import materialize
from socialframe.tables import load_table

WINDOW = 4096
END_OF_TEXT = 2


def default_tokenizer() -> str:
    """The lower-casing 49k vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    docs = load_table(spark, folder, "documents")
    pieces = packing.pack_documents(docs, default_tokenizer(), END_OF_TEXT, WINDOW)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _held_out() -> Column:
    """A fifth of the documents, chosen by their id, kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model fitted outside the held-out fifth."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    labels = load_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs.where(~_held_out()), labels.where(~_held_out()))
    return toxicity.score_texts(docs, model, "score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, exact ones counted by themselves."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(docs, "found").select("doc_id", "found.*")
    base = F.filter("notices", lambda n: (n.errors == 0) & n.notice.isin(*BASE_NOTICES))
    likeness = F.transform("notices", lambda n: 1 - n.errors / F.length(n.notice))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct("notices.label")), ",").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document as counts and span lists."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs).select("doc_id", "secrets")
    base = ("assign", "access", "hex")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


# Words of a shingle, and the most bits in which linked fingerprints differ.
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 3, 2


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, SIMHASH_SHINGLE, SIMHASH_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of earlier documents."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, tried out on a half-replaced text and the next one."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    rows = fingerprints.with_successor(docs).withColumn("edited", edited)
    prints = rows.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_column(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint_column(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.fingerprint_column(F.col("next_text")).alias("next_fingerprint"),
    )
    return prints.select(
        *prints.columns[:-1],
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


# Between the sources' own sizes (1) and equal shares (0).
MIX_POWER = 0.7


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, in random order."""
    docs = load_table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs, MIX_POWER))


SHARDS = 8


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal counts along a Hilbert curve."""
    docs = load_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    return hilbert_shards.hilbert_shards(rows, ["source", "lang", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether fixed and learnt rules keep it."""
    docs = load_table(spark, folder, "documents")
    labels = load_table(spark, folder, "labels")
    stats, _ = materialize(quality_rules.text_statistics(docs), "statistics")
    judged = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    labelled, _ = materialize(stats.join(judged, "doc_id"), "labelled")
    rules = quality_rules.learn_rules(labelled)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark")
    return lexical_search.search_items(docs, items, k=10)


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark them."""
    return source_divergence.audit_sources(load_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents with nearly the same four-word shingles."""
    found = set_sketch.near_duplicate_sets(load_table(spark, folder, "documents"), size=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
