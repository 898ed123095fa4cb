"""Near-duplicate documents by a chosen-path similarity join over five-word shingles.

Several independent trees branch the documents by selected minwise tokens:
documents stay together as long as they agree on one token after another.
A node with few documents is compared exhaustively, a larger one branches
again; one that stays large to the end is compared block by block.

Links are confirmed on the full shingle sets in two rounds.  The first needs
only as many links as hold similar texts together.  The second tries every
possible pair that is still unconnected, so members of one group are never
compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import attach, flag_maybe, key_filter, stash, whole_groups
from retention.llm.words import distinct_shingles, mix, word_batches

SHINGLE = 5
#: Documents are linked when 100 x shared shingles >= SIMILARITY x all shingles of the two.
SIMILARITY = 75
#: By this number of trees, two texts of the least similarity share a node of the last level in 99.8% of cases, and more often higher up.
TREES, DEPTH = 16, 4
#: A node with more documents than this branches again; it is also the most that one block has of its own.
SMALL_NODE = 1000
#: Documents of a large node that all its blocks see in the first round, to link the blocks.
PIVOTS = 8
#: Minwise tokens of a sketch, one byte each; how many of them the first round uses, and how many are looked at first.
SKETCH, FIRST_ROUND, GLANCE = 384, 192, 64
#: Sketch agreement from which a pair may be similar enough: 3.7 standard errors below the least similarity that links.
POSSIBLE = 0.67
#: Texts compared with one copy of a common partner.
PARTNERS_PER_TASK = 200
#: Pairs of texts whose sketches are compared in one numpy step.
PAIRS_PER_STEP = 1 << 14

_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH_SEEDS = mix(np.arange(1000, 1000 + SKETCH, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """Per document: number of distinct shingles, two hashes of the whole set, the minwise tokens of every tree, and a sketch."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_batches(batch.column(1)):
                hashes, first = distinct_shingles(words, SHINGLE)
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                tokens = np.zeros((len(sizes), len(_SEEDS)), dtype="<u4")
                sketch = np.zeros((len(sizes), SKETCH), dtype=np.uint8)
                set_a, set_b = np.zeros((2, len(sizes)), dtype=np.uint64)
                if len(some):
                    at = first[:-1][some]
                    for k, seed in enumerate(_SEEDS):
                        tokens[some, k] = np.minimum.reduceat((hashes * seed) >> np.uint64(32), at)
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for k, seed in enumerate(_SKETCH_SEEDS):
                        sketch[some, k] = np.minimum.reduceat(short * seed, at).astype(np.uint8)
                    set_a[some], set_b[some] = np.add.reduceat(hashes, at), np.add.reduceat(mix(hashes), at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.rows], pa.array(sizes.astype(np.int64)), _signed(set_a), _signed(set_b), *[pa.array([t.tobytes() for t in x], pa.binary()) for x in (tokens, sketch)]],
                    ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        profile, "doc_id long, n_shingles long, set_a long, set_b long, tokens binary, sketch binary"
    )


def _paths(tokens: pa.Array) -> np.ndarray:
    """Node keys of each document, as (document, tree, level): a node is known by the tokens that lead to it."""
    t = np.frombuffer(b"".join(x.as_py() for x in tokens), dtype="<u4").reshape(-1, TREES, DEPTH).astype(np.uint64)
    out = np.empty(t.shape, dtype=np.uint64)
    key = np.broadcast_to(mix(np.arange(TREES, dtype=np.uint64) + np.uint64(77)), t.shape[:2])
    for level in range(DEPTH):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + t[:, :, level])
        out[:, :, level] = key
    return out


def tree_nodes(sets: DataFrame) -> DataFrame:
    """Per node that is compared: tree, node, doc_id of its documents, and their number, size.  `sets` has one document for each distinct set."""

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([_signed(_paths(batch.column(0))[:, :, 0].ravel())], ["node"])

    top = sets.select("tokens").mapInArrow(firsts, "node long").groupBy("node").count().where("count > 1")
    shared = stash(key_filter(top, "node"))

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                paths = _paths(batch.column(1)).reshape(-1, DEPTH)
                docs = np.repeat(batch.column(0).to_numpy(), TREES)
                trees = np.tile(np.arange(TREES, dtype=np.int32), batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(trees), *[_signed(paths[:, k]) for k in range(DEPTH)]],
                    ["doc_id", "tree", *[f"n{k}" for k in range(DEPTH)]],
                )

    levels = ", ".join(f"n{k} long" for k in range(DEPTH))
    rows = flag_maybe(sets.select("doc_id", "tokens").mapInArrow(branches, f"doc_id long, tree int, {levels}"), F.col("n0"), shared, "several")
    steps = stash(
        rows.where("several").select("doc_id", "tree", F.posexplode(F.array(*[f"n{k}" for k in range(DEPTH)])).alias("level", "node"))
    )
    sizes = steps.groupBy("node").agg(F.count("*").alias("size"))
    # The first level where a document's node is small, or else the deepest.
    order = F.when(F.col("size") <= SMALL_NODE, F.col("level")).otherwise(2 * DEPTH - F.col("level"))
    return (
        steps.join(sizes, "node")
        .groupBy("doc_id", "tree")
        .agg(F.min_by(F.struct("node", "size"), order).alias("leaf"))
        .select("doc_id", "tree", "leaf.*")
        .where("size > 1")
    )


def _agreement(sketches: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Equal tokens of every two possible pairs, 0 for pairs that agree in too few."""
    n, out = len(sketches), np.zeros(possible.shape, dtype=np.uint16)
    glance = np.ascontiguousarray(sketches[:, :GLANCE].T)
    step = max(1, PAIRS_PER_STEP // n)
    for at in range(0, n, step):
        same = (glance[:, at : at + step, None] == glance[:, None, :]).sum(axis=0, dtype=np.uint8)
        # Four and a half standard errors below the least similarity that links.
        left, right = np.nonzero(possible[at : at + step] & (same >= GLANCE // 2))
        for k in range(0, len(left), PAIRS_PER_STEP):
            i, j = left[k : k + PAIRS_PER_STEP] + at, right[k : k + PAIRS_PER_STEP]
            out[i, j] = (sketches[i] == sketches[j]).sum(axis=1)
    out[out < POSSIBLE * sketches.shape[1]] = 0
    return out


def _spanning_pairs(agree: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Pairs that would connect all that possible pairs connect, the most similar ones first."""
    chosen, rows = [], np.arange(len(agree))
    while True:
        between = np.where(label[:, None] != label, agree, 0)
        partner = between.argmax(axis=1)
        best = between[rows, partner]
        # The most similar pair of every group with any other.
        order = np.lexsort((-best.astype(np.int64), label))
        tops = order[np.append(True, np.diff(label[order]) != 0)]
        tops = tops[best[tops] > 0]
        if not len(tops):
            return np.concatenate(chosen) if chosen else np.empty((0, 2), dtype=np.int64)
        chosen.append(np.column_stack([tops, partner[tops]]))
        for i, j in chosen[-1].tolist():
            if label[i] != label[j]:
                label = np.where(label == label[j], label[i], label)


def candidate_pairs(members: DataFrame, all_pairs: bool) -> DataFrame:
    """Distinct pairs (left < right) of unconnected documents to confirm: all possible ones, or just enough to connect them.

    `members` has tree, node, doc_id, component_id, n_shingles, guest, sketch
    and, for all pairs, leaves: the document's node in every tree.  Two guests
    of a block aren't compared there, as each is at home in another, and a
    pair that shares nodes of several trees is only put out by the first.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, docs, group, sizes, guest, tree = (table.column(k).to_numpy() for k in range(6))
            sketches = np.frombuffer(b"".join(x.as_py() for x in table.column(6)), dtype=np.uint8).reshape(len(node), -1)
            leaves = np.frombuffer(b"".join(x.as_py() for x in table.column(7)), dtype=">i8").reshape(len(node), -1) if all_pairs else None
            cuts = np.flatnonzero(np.diff(node)) + 1
            found = [np.empty((0, 2), dtype=np.int64)]
            for at, to in zip(np.append(0, cuts).tolist(), np.append(cuts, len(node)).tolist()):
                n, g, away = sizes[at:to], group[at:to], guest[at:to]
                fits = 100 * n[:, None] >= SIMILARITY * n
                possible = fits & fits.T & (g[:, None] != g) & ~(away[:, None] & away)
                if possible.any():
                    agree = _agreement(sketches[at:to], possible)
                    pairs = np.argwhere(np.triu(agree)) if all_pairs else _spanning_pairs(agree, g)
                    if all_pairs and tree[at]:
                        here = leaves[at:to, : tree[at]]
                        pairs = np.concatenate([p[~((here[p[:, 0]] == here[p[:, 1]]) & (here[p[:, 0]] != 0)).any(axis=1)] for p in np.array_split(pairs, len(pairs) // PAIRS_PER_STEP + 1)])
                    found.append(docs[at:to][pairs])
            pairs = np.sort(np.concatenate(found), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["left", "right"])

    rows = members.select("node", "doc_id", "component_id", "n_shingles", "guest", "tree", "sketch", *["leaves"] * all_pairs)
    return rows.repartition("node").sortWithinPartitions("node", "doc_id").mapInArrow(compare, "left long, right long").where("left < right").distinct()


def _in_blocks(rows: DataFrame, everywhere: Column) -> DataFrame:
    """Deal the documents of large nodes into blocks; those marked `everywhere` are guests of all other blocks."""
    blocks = F.ceil(F.col("size") / SMALL_NODE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    seen_in = F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    small = rows.where(F.col("size") <= SMALL_NODE).withColumn("guest", F.lit(False))
    large = rows.where(F.col("size") > SMALL_NODE).withColumn("own", own).withColumn("block", F.explode(seen_in))
    large = large.withColumn("guest", F.col("own") != F.col("block")).withColumn("node", F.xxhash64("node", "block"))
    columns = ["tree", "node", "doc_id", "component_id", "guest"]
    return small.select(*columns).union(large.select(*columns))


def linked_components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Per linked document: doc_id and component_id."""
    nodes, sketches = stash(tree_nodes(sets)), sets.select("doc_id", "n_shingles", "sketch")
    # One in size / PIVOTS documents is seen by all blocks of its node.
    pivot = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.greatest(F.floor(F.col("size") / PIVOTS), F.lit(1))) == 0
    rows = _in_blocks(nodes.withColumn("component_id", F.col("doc_id")), pivot)
    starts = sketches.withColumn("sketch", F.substring("sketch", 1, FIRST_ROUND))
    found = components(confirmed_links(docs, stash(candidate_pairs(rows.join(starts, "doc_id"), all_pairs=False))))

    # From here on, only nodes whose documents aren't all connected matter.
    rows = stash(nodes.join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")))
    parts = rows.groupBy("node", "component_id").agg(F.count("*").alias("members"))
    largest = parts.groupBy("node").agg(F.max_by("component_id", F.struct("members", "component_id")).alias("largest"), F.count("*").alias("parts"))
    rows = rows.join(largest.where("parts > 1").select("node", "largest"), "node")
    rows = _in_blocks(rows, F.col("component_id") != F.col("largest"))
    # Every document's node in each tree, as bytes; 0 where it has none.
    own = [F.coalesce(F.max(F.when(F.col("tree") == t, F.col("node"))), F.lit(0)) for t in range(TREES)]
    leaves = nodes.groupBy("doc_id").agg(F.unhex(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in own])).alias("leaves"))
    members = rows.join(sketches, "doc_id").join(leaves, "doc_id")
    late = stash(confirmed_links(docs, stash(candidate_pairs(members, all_pairs=True))))
    if late.isEmpty():
        return found
    # The new links join whole components, so only their ids are needed.
    ends = found.select("doc_id", "component_id")
    for side in ("left", "right"):
        late = late.join(ends.select(F.col("doc_id").alias(side), F.col("component_id").alias("_c")), side, "left")
        late = late.withColumn(side, F.coalesce("_c", side)).drop("_c")
    joined = components(late.where("left != right")).withColumnRenamed("component_id", "joined")
    # A document that had no link before is its own component.
    everyone = found.unionByName(joined.select("doc_id", F.col("doc_id").alias("component_id"))).distinct()
    renamed = everyone.join(joined.withColumnRenamed("doc_id", "component_id"), "component_id", "left")
    return renamed.groupBy("doc_id").agg(F.min(F.coalesce("joined", "component_id")).alias("component_id"))


def confirmed_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough.

    The partners of one document travel to it in groups of bounded size, and
    are compared one after another.
    """
    many = pairs.groupBy("left").agg(F.ceil(F.count("*") / PARTNERS_PER_TASK).alias("parts"))
    routed = pairs.join(many, "left").withColumn("part", F.pmod(F.xxhash64("right"), F.col("parts")))
    heads = many.select("left", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    routes = routed.select(F.col("right").alias("doc_id"), "left", "part").union(heads.select(F.col("left").alias("doc_id"), "left", "part"))
    routes = stash(routes.groupBy("doc_id").agg(F.collect_list(F.struct("left", "part")).alias("to")))
    wanted = attach(docs.select("doc_id", "text"), routes).where("to is not null")
    texts = wanted.select("doc_id", "text", F.explode("to").alias("to")).select(
        F.xxhash64("to.left", "to.part").alias("group"), F.col("to.left").alias("left"), "doc_id", "text"
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, head = None, np.empty(0, dtype=np.uint64)
        for batch in batches:
            groups, left, right = (batch.column(k).to_numpy() for k in (0, 1, 2))
            good = np.zeros(len(left), dtype=bool)
            for words in word_batches(batch.column(3)):
                hashes, first = distinct_shingles(words, SHINGLE)
                for k, row in enumerate(range(words.rows.start, words.rows.stop)):
                    own = hashes[first[k] : first[k + 1]]
                    if left[row] == right[row]:
                        group, head = groups[row], own
                    elif group == groups[row] and len(own):
                        at = np.searchsorted(head, own)
                        both = int((head[np.minimum(at, len(head) - 1)] == own).sum()) if len(head) else 0
                        good[row] = 100 * both >= SIMILARITY * (len(own) + len(head) - both)
            yield pa.RecordBatch.from_arrays([pa.array(left[good]), pa.array(right[good])], ["left", "right"])

    # The common partner has the smaller id, so it comes first in its group.
    return texts.repartition("group").sortWithinPartitions("group", "doc_id").mapInArrow(confirm, "left long, right long")


def components(links: DataFrame) -> DataFrame:
    """Per linked document: doc_id, component_id, the smallest doc_id that its links lead to.

    Each round joins every document to its smallest neighbour and keeps only
    the links between the groups that result, so the links dwindle quickly.
    """
    edges = stash(links.select("left", "right").distinct())
    labels = edges.select(F.explode(F.array("left", "right")).alias("doc_id")).distinct().withColumn("component_id", F.col("doc_id"))
    while not edges.isEmpty():
        both = edges.union(edges.select("right", "left"))
        up = both.groupBy("left").agg(F.least(F.min("right"), F.col("left")).alias("up"))
        top = up.select(F.col("left").alias("up"), F.col("up").alias("top"))
        step = stash(up.join(top, "up").select(F.col("left").alias("component_id"), "top"))
        labels = stash(labels.join(step, "component_id", "left").select("doc_id", F.coalesce("top", "component_id").alias("component_id")))
        ends = [step.select(F.col("component_id").alias(c), F.col("top").alias(f"new_{c}")) for c in ("left", "right")]
        edges = stash(
            edges.join(ends[0], "left").join(ends[1], "right").where("new_left != new_right")
            .select(F.col("new_left").alias("left"), F.col("new_right").alias("right")).distinct()
        )
    return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are compared without regard to the case of A to Z.  A text with
    fewer than five words is one shingle; one without words, or null, has
    none and is linked with nothing.  Documents with equal sets are one
    class, and links are sought between classes.  doc_id should be unique
    and not null; other columns are ignored.
    """
    profiles = stash(shingle_profiles(docs))
    filled = profiles.where("n_shingles > 0")
    classes = filled.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = filled.drop("tokens", "sketch").join(classes.where("copies > 1").drop("copies"), ["n_shingles", "set_a", "set_b"]).select("doc_id", "first_id")
    classed = stash(profiles.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("first_id", F.coalesce("first_id", "doc_id")))
    sets = stash(filled.select("doc_id", "n_shingles", "tokens", "sketch").join(classed.where("doc_id = first_id").select("doc_id"), "doc_id"))
    found = linked_components(docs, sets)
    result = classed.join(found.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    component = F.coalesce("component_id", "first_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
