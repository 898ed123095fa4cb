"""The corpus pipeline on a small corpus with planted copies, leaks and toxic texts, all made up for the test."""

import os
import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "river stone garden window letter winter music paper bridge summer forest candle market silver morning".split()


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts 0-59, toxic ones 100-139, exact copies 200-204, near copies 300-304 and leaks 400-404; odd rows from 500."""
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    clean = {i: _prose(rng, 120) for i in range(60)}
    toxic = {100 + i: _prose(rng, 20) + " you are a vile stupid moron and everyone hates such idiots " + _prose(rng, 10) for i in range(40)}
    items = {i: f"How many {rng.choice(WORDS)} boats does the harbour of {w} hold when each pier takes {n} of them and {n + 3} piers stand empty" for i, (w, n) in enumerate(zip(WORDS, range(20, 30)))}
    exact = {200 + i: clean[i].upper() for i in range(5)}
    near = {300 + i: clean[10 + i].replace(clean[10 + i].split()[60], "changed") for i in range(5)}
    leaks = {400 + i: _prose(rng, 40) + " " + items[i] + " " + _prose(rng, 40) for i in range(5)}
    odd = {500: None, 501: "", 502: _prose(rng, 30_000)}
    docs = clean | toxic | exact | near | leaks | odd
    rows = [(i, t, "en", "here", "more") for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _bucket string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in docs if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = {r["doc_id"] for r in docs.collect()}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stash(stage(spark, docs, corpus))
        assert docs.columns == ["doc_id", "text", "lang", "source", "_bucket"]
        now = {r["doc_id"] for r in docs.collect()}
        gone, left = left - now, now
        if name == "toxicity":
            assert gone == set(range(100, 140))
        elif name == "exact duplicates":
            assert gone == set(range(5)) | {500}  # the largest id of equal texts stays; null equals empty
        elif name == "near duplicates":
            assert gone == set(range(300, 305))  # the smallest id stays
        else:
            assert gone == set(range(400, 405))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a tokenizer")
def test_run_packs_what_is_left(spark, corpus):
    rows = pipeline.run(spark, corpus).collect()
    assert {r["doc_id"] for r in rows} == set(range(5, 60)) | set(range(200, 205)) | {501, 502}
    sizes = {r["doc_id"]: r["doc_tokens"] for r in rows}
    assert sum(r["length"] for r in rows) == sum(sizes.values())


def test_empty_corpus(spark, corpus, tmp_path):
    """No documents give no documents at every stage."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).count() == 0
