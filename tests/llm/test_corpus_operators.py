"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.llm import near
from retention.llm.boilerplate import remove_shared_lines
from retention.llm.exact import exact_groups
from retention.llm.languages import identify, train, train_on_corpus
from retention.llm.leaks import find_leaks
from retention.llm.near import near_duplicates
from retention.llm.packing import CorpusTokenizer, pack
from retention.llm.pages import extract_text
from retention.llm.passages import remove_passages
from retention.llm.toxicity import learn_lexicon, score_toxicity
from retention.llm.urls import judge_urls, spread_trust

DOCS = "doc_id long, text string, lang string, source string, length long, kept string"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(("ka", "Lo", "mi", "té", "ru", "sen")) for _ in range(3)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, a very long text, and null, empty, blank and short ones."""
    rng = random.Random(5)
    base = _words(rng, 150)
    passage = " ".join(_words(rng, 60))
    out: list[str | None] = [None, "", " \n\t", "one", "One", "a b c d e", "A b c d e", "x y \x0b z", "É é", "é é"]
    out += [" ".join(base), " ".join(base).upper(), "\n".join(base)]
    for k in range(12):
        own = list(base)
        for at in rng.sample(range(150), k):
            own[at] = "changed"
        out.append(" ".join(own))
    out += [" ".join(_words(rng, 30)) + " " + passage + " " + " ".join(_words(rng, 30)) for _ in range(6)]
    out += [passage, "again " * 300, " ".join(_words(rng, 20_000))]
    return dict(enumerate(out, start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", f"s{i % 4}", 1, "no") for i, t in texts.items()], DOCS).repartition(3)


def _low(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[_low(t)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    rows = exact_groups(docs, fingerprint_all=True).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == want
    lean = exact_groups(docs).collect()
    assert {r["doc_id"]: r["keep_id"] for r in lean} == {i: w[0] for i, w in want.items()}
    assert any(r["text_sha256"] is None for r in lean)


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = _low(t).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_every_unconnected_pair_of_a_large_node_is_tried(spark, monkeypatch):
    """40 equal sketches in blocks of 8: the 25 of the largest group stay at home, and all others visit them."""
    monkeypatch.setattr(near, "SMALL_NODE", 8)
    rows = [(0, 7, i, 40, 0 if i < 25 else i, 100, bytearray(near.SKETCH), bytearray(8 * near.TREES)) for i in range(40)]
    members = spark.createDataFrame(rows, "tree int, node long, doc_id long, size long, component_id long, n_shingles long, sketch binary, leaves binary")
    dealt = near._in_blocks(members, F.col("component_id") != 0).join(members.select("doc_id", "n_shingles", "sketch", "leaves"), "doc_id")
    pairs = {(r["left"], r["right"]) for r in near.candidate_pairs(dealt, all_pairs=True).collect()}
    assert pairs == {(a, b) for b in range(25, 40) for a in range(b)}
    few = near.candidate_pairs(dealt, all_pairs=False).count()
    assert 15 <= few < 100


def test_large_family_of_similar_texts(spark):
    """2,500 texts that differ from a common one in a few places: which of them are linked varies from pair to pair."""
    rng = np.random.default_rng(8)
    base, n = [f"w{k}" for k in range(300)], 2500
    keeps, texts = np.ones((n, 296), dtype=np.float32), []
    for i in range(n):
        own = list(base)
        for at in rng.choice(60, size=rng.integers(4, 13), replace=False) * 5:
            own[at] = f"n{i}-{at}"
            keeps[i, max(0, at - 4) : at + 1] = 0
        texts.append((i, " ".join(own)))
    shared = keeps @ keeps.T
    linked = 100 * shared >= 75 * (2 * 296 - shared)
    label = np.arange(n)
    while True:
        lowest = np.where(linked, label, n).min(axis=1)
        if (lowest == label).all():
            break
        label = lowest
    assert 100 < len(set(label.tolist())) < 2400
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()}
    component = np.array([got[i] for i in range(n)])
    a, b = np.nonzero(np.triu(linked, 1))
    assert len(a) > 5000 and (component[a] == component[b]).mean() >= 0.998  # links found
    assert (label[component] == label).all()  # and none made up


def test_links_among_similar_but_unlinked_texts(spark):
    rng = random.Random(11)
    base = [f"w{k}" for k in range(2000)]

    def changed(words: list[str], n: int) -> list[str]:
        own = list(words)
        for at in rng.sample(range(0, 2000, 5), n):
            own[at] = f"n{rng.random()}"
        return own

    family = [changed(base, 35) for _ in range(120)]
    family += [changed(text, 55) for text in family[:8]]
    sets = [{tuple(t[k : k + 5]) for k in range(1996)} for t in family]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert len(set(label)) == 120
    rows = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(family)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(label))


def test_remove_passages(docs, texts):
    first: dict[tuple, int] = {}
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(split):
        for k in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][k : k + 50]), i)
    want = {}
    for i, words in split.items():
        keep = [True] * len(words)
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                keep[k : k + 50] = [False] * 50
        want[i] = (b" ".join(w for w, k in zip(words, keep) if k).decode(), len(words), keep.count(False))
    assert any(w[2] for w in want.values())
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_passages(docs).collect()} == want


def test_packing_keeps_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sorted(pack(docs, path, length=256).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    place = 0
    own = defaultdict(bytes)
    for r in pieces:
        assert r["sequence_id"] * 256 + r["offset"] == place and len(r["ids"]) == 4 * r["length"] > 0
        assert r["start"] * 4 == len(own[r["doc_id"]])
        own[r["doc_id"]] += r["ids"]
        place += r["length"]
    plain = CorpusTokenizer(path).tokenizer
    for i, t in texts.items():
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        assert zlib.crc32(own[i]) == zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ("the", "ing", "and", "wh"), "bb": ("ción", "que", "ñ", "ar")}
    made = [(k, "".join(rng.choice(parts[k]) + rng.choice(("", " ")) for _ in range(60))) for k in ("aa", "bb") for _ in range(60)]
    network = train([t for _, t in made[::2]], [k for k, _ in made[::2]], steps=120)
    rows = [(i, t, k) for i, (k, t) in enumerate(made[1::2])] + [(900, None, None), (901, "", None), (902, "12 !", None), (903, made[0][1] * 500, "aa")]
    got = {r["doc_id"]: r for r in identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), network).collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in rows if k)
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert {r["lang_pred"] for r in identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), None).collect()} == {"und"}


def test_training_sees_whole_texts(spark):
    """Texts that start alike for 6,000 characters and differ only afterwards."""
    rows = [(i, "1 2 3 " * 1000 + word * 1500, lang) for i in range(40) for word, lang in ((("the and ", "aa"), ("que los ", "bb"))[i % 2],)]
    network = train_on_corpus(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "and the and the"), (2, "los que los que")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify(docs, network).collect()} == {1: "aa", 2: "bb"}
    assert train_on_corpus(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_toxicity_sees_through_lookalikes(spark):
    rng = random.Random(8)
    clean = [" ".join(_words(rng, 40)) for _ in range(120)]
    # Invented insults: "zorbelig" and "mufftar".
    toxic = [t + " zorbelig du mufftar" for t in clean[:60]]
    lexicon = learn_lexicon(clean[60:] + toxic, [0] * 60 + [1] * 60, toxic_rate=0.2)
    rows = [(1, "ka lo Z0RB3LIG mufftаr mi"), (2, "ka lo mi ru"), (3, None), (4, ""), (5, clean[0] * 200)]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), lexicon).collect()}
    assert score[1] > 0.5 and max(score[i] for i in (2, 3, 4, 5)) < 0.3
    assert all(0 <= s <= 1 for s in score.values())


def test_leaks_with_other_numbers_and_names(spark):
    item = "A farmer called Tom sells 12 baskets of ripe plums to Anna and then buys 7 small goats from Tom for his farm"
    other = item.replace("Tom", "Peter").replace("12", "340").replace("7 ", "15 ")
    mixed = item.replace("called Tom", "called Peter")
    rows = [(1, "Before. " + item + " after"), (2, other), (3, "nothing of the kind is said here at all"), (4, None), (5, ""), (6, mixed[:60])]
    bench = [(10, item), (11, None), (12, ""), (13, "too short")]
    args = [spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")]
    got = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in find_leaks(*args).collect()}
    assert set(got) == {(1, 10), (2, 10)} and got[1, 10] == 0 < got[2, 10]
    assert find_leaks(args[0], args[1].limit(0)).collect() == []


def test_leaks_that_occur_twice_with_other_values(spark):
    item = "A farmer called Tom sells 12 baskets of ripe plums to Anna and then buys 7 small goats from Tom for his farm"
    other = item.replace("Tom", "Peter").replace("Anna", "Maria").replace("12", "340").replace("7 ", "15 ")
    docs = spark.createDataFrame([(1, f"{item} {other}"), (2, f"{other}. Next one: {other.replace('Peter', 'Paul')}")], "doc_id long, text string")
    got = {r["doc_id"]: r["n_changed"] for r in find_leaks(docs, spark.createDataFrame([(10, item)], "item_id long, text string")).collect()}
    assert set(got) == {1, 2} and got[1] == 0 < got[2]


def test_leaks_with_names_that_open_sentences(spark):
    item = "Tom has 12 apples. Tom gives 3 to Anna. How many apples does Tom keep?"
    docs = spark.createDataFrame([(1, item.replace("Tom", "Sam")), (2, item)], "doc_id long, text string")
    got = {r["doc_id"]: r["n_changed"] for r in find_leaks(docs, spark.createDataFrame([(10, item)], "item_id long, text string")).collect()}
    assert got == {1: 1, 2: 0}


def test_scattered_windows_are_no_leak(spark):
    """An item's windows far apart in any order, against the item itself behind as much other text."""
    rng = random.Random(2)
    item = "every spring the old miller walks along the quiet river and counts which of the wooden boats still float well enough to carry flour"
    words = item.split()
    pieces = [" ".join(words[k : k + 5]) for k in range(len(words) - 4)]
    rng.shuffle(pieces)
    scattered = " ".join(f"{p} {' '.join(_words(rng, 200))}" for p in pieces)
    whole = " ".join(_words(rng, 4000)) + f" {item} " + " ".join(_words(rng, 100))
    docs = spark.createDataFrame([(1, scattered), (2, whole), (3, f"{scattered} {item}")], "doc_id long, text string")
    got = {r["doc_id"]: r["n_matched"] for r in find_leaks(docs, spark.createDataFrame([(10, item)], "item_id long, text string")).collect()}
    assert got == {2: len(pieces), 3: len(pieces)}


def test_leaks_against_brute_force(spark):
    """Items of plain words without placeholders: a document leaks one if a stretch of it has three quarters of the item's windows."""
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "te", "ru") for b in ("na", "so", "vi", "du", "pe")]
    items = {i: [rng.choice(vocabulary) for _ in range(24)] for i in range(12)}
    texts = {}
    for d in range(80):
        own = list(items[rng.randrange(12)])
        for at in rng.sample(range(24), rng.randrange(4)):
            own[at] = "other"
        texts[d] = [rng.choice(vocabulary) for _ in range(rng.randrange(50))] + own + [rng.choice(vocabulary) for _ in range(30)]
    want = set()
    for d, t in texts.items():
        for i, item in items.items():
            windows = {tuple(item[k : k + 5]) for k in range(20)}
            if any(len(windows & {tuple(t[k : k + 5]) for k in range(at, at + 32)}) >= 15 for at in range(len(t) - 23)):
                want.add((d, i))
    docs = spark.createDataFrame([(d, " ".join(t), "clash") for d, t in texts.items()], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, bench).collect()} == want and 20 < len(want) < 80
    assert find_leaks(docs.limit(0), bench).collect() == []


def test_shared_lines_go(spark):
    rows = [(i, f"own line {i}\n All rights reserved \n\nend {i}", f"s{i}") for i in range(12)]
    rows += [(20, "All rights reserved", None), (21, None, "s1"), (22, "", "s2"), (23, "on nine sites", "s0")]
    rows += [(30 + i, "on nine sites", f"s{i}") for i in range(9)] + [(50 + i, "one site", "s1") for i in range(40)]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[3] == ("own line 3\n\nend 3", 4, 1)
    assert got[20] == ("", 1, 1) and got[21] == (None, 0, 0) and got[22] == ("", 1, 0)
    assert got[30][2] == 0 and got[50][2] == 0 and len(got) == len(rows)


def test_page_text(spark):
    page = '<nav><a>Home page of all our news</a></nav><div class="x">Read the terms of this site now {i}</div><article><h1>T&amp;C {i}</h1><p>Some   <b>bo</b>ld\n text<br>more</article><div class="comments">I agree {i}</div><script>"</p>"</script>'
    html = [page.replace("{i}", str(i)) for i in range(5)] + ["", None, "just text & more", "<p>open <a title='a > b'>link"]
    rows = [(i, "http://a.org/x" if i < 7 else None, h) for i, h in enumerate(html)]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i][0] for i in range(5)] == [f"T&C {i}\nSome bold text more" for i in range(5)]
    assert got[5] == got[6] == ("", 0) and got[7][0] == "just text & more" and got[8][0] == "open link"


def _page_texts(spark, html: list[str]) -> list[str]:
    rows = [(i, "http://a.org/x", h, "extra") for i, h in enumerate(html)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, page string").repartition(3)).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_names_around_an_article_do_not_remove_it(spark):
    article = "<article><p>Rain fell on the old town.</p></article>"
    comments = '<ol class="comment-list"><li><article class="comment-body">I agree</article></li></ol>'
    html = [
        f'<body class="single has-sidebar">{article}</body>',
        f'<div class="search-page">{article}</div>',
        '<article class="post share-enabled"><p>Rain fell on the old town.</p></article>',
        '<article><section class="notice-of-intent"><p>Rain fell on the old town.</p></section><div class="share-buttons">Send it</div></article>',
        f'<form id="search">{article}</form>',
        f'<main>{article}{comments}</main><div class="related-posts"><article>Other news</article></div>',
        f'{article}<div class="widget"><article>Other news</article></div>{comments}',
    ]
    assert _page_texts(spark, html) == ["Rain fell on the old town."] * len(html)


def test_repeated_runs_of_a_host(spark):
    """Notices on two pages each, among many long pages; runs must not reach into the next block."""
    rng = random.Random(4)
    notice = [" ".join(_words(rng, 9)) for _ in range(5)]
    own = [f"The {' '.join(_words(rng, 4))}" for _ in range(10)]
    small = [f"<div>{notice[i // 2]}</div><div><p>{own[i]} {i}</p><p>{' '.join(_words(rng, 60))}</p><h2>More</h2></div>" for i in range(10)]
    want = [h.split("</div>", 1)[1].replace("</p><p>", "\n").replace("</p><h2>", "\n") for h in small]
    want = [w.replace("<div><p>", "").replace("</h2></div>", "") for w in want]
    small = [h.replace("<div>", "<div id=note>", 1) for h in small]
    large = [f"<div id=long>{' '.join(_words(rng, 4000))}</div>" for _ in range(40)]
    assert _page_texts(spark, small) == want
    assert _page_texts(spark, small + large)[:10] == want
    copies = _page_texts(spark, [large[0]] * 3)
    assert copies == [large[0][13:-6]] * 3


def test_url_rules_and_trust(spark):
    link = '<a href="http://{}/x">x</a>'
    rows = [
        (1, "http://bad.net/a", ""), (2, "HTTPS://Sub.Example.NET/en/1?x", ""), (3, "http://spam.com", link.format("bad.net") * 3),
        (4, "http://fine.com/", link.format("sub.example.net")), (5, None, None), (6, "no scheme", ""), (7, "http://notnet/", ""),
    ]
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("bad.net", "/a", "net/", "block")
    assert got[2] == ("sub.example.net", "/en/1", "example.net/en/", "allow")
    assert got[3] == ("spam.com", "", None, "block")
    assert got[4][3] == "allow" and got[5] == ("", "", None, "allow") == got[6] and got[7][2] is None


def test_trust_settles_between_hosts_that_link_to_each_other(spark):
    seeds = spark.createDataFrame([("a", 1.0, 0.0)], "host string, trusted double, blocked double")
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "source string, target string, links long")
    trust = {r["host"]: r["trust"] for r in spread_trust(seeds, links).collect()}
    assert abs(trust["a"] - 0.15 / (1 - 0.85**2)) < 0.01 and abs(trust["b"] - 0.85 * trust["a"]) < 0.01


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (exact_groups(none), near_duplicates(none), remove_passages(none), pack(none, path), remove_shared_lines(none), score_toxicity(none, learn_lexicon([], []))):
        assert found.collect() == []
