"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is stored
and read again as the next stage's ``docs``. All but the last return the columns
of ``documents``, further columns included. Null and empty texts pass every stage
as documents without words; with an empty table each stage returns an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialframe.llm import mixing, packing, secret_scan, simhash, toxicity
from socialframe.llm.jobs import (
    END_OF_TEXT,
    MIX_POWER,
    SIMHASH_DISTANCE,
    SIMHASH_SHINGLE,
    WINDOW,
    default_tokenizer,
)
from socialframe.session import RunState
from socialframe.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit_toxicity(docs, load_table(spark, folder, "labels"))
    return toxicity.score_texts(docs, model, "__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs, SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secret_scan.redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated by their source's rate, in random order."""
    return mixing.mix_sources(docs, mixing.source_rates(docs, MIX_POWER))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents in training sequences."""
    return packing.pack_documents(docs, default_tokenizer(), END_OF_TEXT, WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("credentials", redact_credentials),
    ("source mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``.

    A stage's table is deleted once the next one is stored.
    """
    docs, state = load_table(spark, folder, "documents"), RunState(spark, "corpus-stage")
    for _, stage in STAGES:
        docs = state.keep(stage(spark, docs, folder))
        state.release_all_but(1)
    return docs
