"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and works on all that the stage
before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm.exact import exact_groups
from retention.llm.jobs import TOXIC, corpus_tokenizer
from retention.llm.leaks import find_leaks
from retention.llm.near import near_duplicates
from retention.llm.packing import pack
from retention.llm.shared import flag_maybe, key_filter, read, stash
from retention.llm.toxicity import learn_from_corpus, score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id is not in `rejected`; rows with a null doc_id stay, and rows that share an id go together.

    Only documents that may be rejected are shuffled; all others stay where they are read.
    """
    ids = stash(rejected.select(F.col("doc_id").alias("_rejected")))
    hashed = F.xxhash64(F.col("doc_id").cast("long"))
    bitmap = stash(key_filter(ids.select(F.xxhash64(F.col("_rejected").cast("long")).alias("_key")), "_key"))
    flagged = flag_maybe(docs, hashed, bitmap, "_suspect")
    cleared = flagged.where("_suspect").join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")
    return flagged.where("not _suspect").union(cleared).drop("_suspect")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    lexicon = learn_from_corpus(docs, read(spark, folder, "labels"))
    return _without(docs, score_toxicity(docs, lexicon).where(F.col("score") >= TOXIC))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of a fixed length, one row per piece of a document."""
    return pack(docs, corpus_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to documents; each result is written before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, folder))
    return docs
