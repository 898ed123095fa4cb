"""Exact duplicates by progressive refinement: length, then a hash of the start, then a hash of the whole text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import flag_maybe, key_filter, stash

PREFIX_CHARS = 256


def fold_case(text: Column) -> Column:
    """Lower-case A to Z and nothing else; a null counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_groups(docs: DataFrame, fingerprint_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after lower-casing A to Z.  The row with
    the largest doc_id of a group stays.  Nulls and empty texts are equal.
    Rows that repeat a doc_id count as rows of their own; other columns of
    `docs` are ignored.

    The first pass groups rows by length and a hash of their first 256
    characters.  The second reads whole texts only where such a group has
    several rows; `text_sha256` is null for all others unless
    `fingerprint_all` asks for it.  Only hashes are shuffled, never texts.
    """
    rows = docs.select(F.col("doc_id"), fold_case(F.col("text")).alias("text"))
    shape = F.xxhash64(F.octet_length("text"), F.substring("text", 1, PREFIX_CHARS))
    shared = rows.groupBy(shape.alias("shape")).count().where("count > 1")
    read_again = flag_maybe(rows, shape, stash(key_filter(shared, "shape")), "suspect")
    digest = F.unhex(F.sha2("text", 256))
    hashed = stash(
        read_again.select("doc_id", "suspect", (digest if fingerprint_all else F.when(F.col("suspect"), digest)).alias("digest"))
    )
    suspects = hashed.where("suspect")
    groups = suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    found = suspects.join(groups, "digest", "left").unionByName(hashed.where("not suspect"), allowMissingColumns=True)
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
