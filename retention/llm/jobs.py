"""Corpus jobs of (spark, folder): each reads the corpus tables under the folder and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm.boilerplate import remove_shared_lines
from retention.llm.codebooks import compress
from retention.llm.exact import exact_groups
from retention.llm.languages import identify, train_on_corpus
from retention.llm.leaks import find_leaks
from retention.llm.near import near_duplicates
from retention.llm.packing import pack
from retention.llm.pages import extract_text
from retention.llm.passages import remove_passages
from retention.llm.shared import read
from retention.llm.topk import build_index, search
from retention.llm.toxicity import learn_from_corpus, score_toxicity
from retention.llm.urls import judge_urls
from retention.llm.vectors import integer_vectors, widest
from retention.llm.whitening import whiten

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Score from which a text counts as toxic.
TOXIC = 0.3


def corpus_tokenizer() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold, from a checksum of its id, so that held-out rows are the same in every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten sources or more share."""
    return remove_shared_lines(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from training."""
    docs = read(spark, root, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    found = identify(docs, train_on_corpus(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document; a quarter of them is held out from training."""
    docs = read(spark, root, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    lexicon = learn_from_corpus(docs, read(spark, root, "labels").where(~held_out))
    found = score_toxicity(docs, lexicon)
    return found.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= TOXIC, 1).otherwise(0).alias("predicted"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by its url and the links between hosts."""
    return judge_urls(read(spark, root, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids."""
    pieces = pack(read(spark, root, "documents"), corpus_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, with the fingerprint of its text."""
    return exact_groups(read(spark, root, "documents"), fingerprint_all=True)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a checksum of what stays."""
    found = remove_passages(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def most_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of largest inner product with every fiftieth one, exactly."""
    table = read(spark, root, "embeddings")
    vectors = integer_vectors(table, 256, widest(table, "embedding")[1])
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"), 5)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector in four bytes, with its error and that of all vectors of its label."""
    coded, books = compress(read(spark, root, "embeddings"), 1024)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    text = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 32 leading uncorrelated components of every vector, each of unit variance."""
    found = whiten(read(spark, root, "embeddings"), 64, 32)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
