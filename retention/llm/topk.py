"""Exact search for the vectors of largest inner product in an impact-ordered index.

The index holds one posting list per block of vectors and dimension: the
block's members by falling component, the impact.  A search takes segments of
these lists score at a time, those with the largest share in the query's
scores first, and adds the shares up.  It stops only once the sums prove that
few members can still be among the best; these are then scored exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.shared import stash
from retention.llm.vectors import as_matrix

#: Vectors of one index block, and queries that visit a block together.
PER_BLOCK, PER_GROUP = 16_384, 1_024
#: Quantised impact levels on either side of zero.
LEVELS = 64
#: Shares of the largest possible contribution down to which segments are taken before each look at the bounds.
CUTS = (1 / 16, 1 / 64, 0, -1 / 64, -1 / 32, -1 / 16, -1 / 8, -1 / 4, -2)
#: Most partitions of a search; beyond, a task handles several pairs of block and query group one by one.
MOST_TASKS = 20_000
_POSTINGS = "block int, dimension int, members array<int>, impacts array<int>, vec_ids array<long>"


def build_index(vectors: DataFrame) -> DataFrame:
    """Posting lists (block, dimension, members, impacts, vec_ids) of integer vectors (vec_id, x), kept in the shared folder.

    `members` are places in the block, whose ids are in `vec_ids` of dimension 0.
    Every vector is indexed, repeated ids included.
    """
    blocks = max(1, -(-vectors.count() // PER_BLOCK))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        x = as_matrix(table.column("x"), len(held[0].column(1)[0]))
        ids, block = table.column("vec_id").to_numpy(), TaskContext.get().partitionId()
        for d in range(x.shape[1]):
            order = np.argsort(-x[:, d], kind="stable")
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([d], pa.int32()), pa.array([order], pa.list_(pa.int32())),
                 pa.array([x[order, d]], pa.list_(pa.int32())), pa.array([None if d else ids], pa.list_(pa.int64()))],
                ["block", "dimension", "members", "impacts", "vec_ids"],
            )

    return stash(vectors.select("vec_id", "x").repartition(blocks).mapInArrow(postings, _POSTINGS))


class Block:
    """One block of the index, ready for searches."""

    def __init__(self, members: np.ndarray, impacts: np.ndarray, ids: np.ndarray):
        self.ids, self.members, (width, size) = ids, members, members.shape
        self.x = np.empty((size, width), dtype=np.int64)
        self.x[members, np.arange(width)[:, None]] = impacts
        self.bits = int(width).bit_length()  # the low bits of a sum count the lists that a member was met in
        self.packed = impacts << self.bits
        self.largest = int(np.abs(impacts).max())
        self.step = self.largest // LEVELS + 1
        level = impacts // self.step + LEVELS + 1
        counts = np.bincount((level + np.arange(width)[:, None] * (2 * LEVELS + 4)).ravel(), minlength=width * (2 * LEVELS + 4))
        #: [d, l]: members of level l or higher in dimension d, which is where level l ends in its list.
        self.ends = counts.reshape(width, -1)[:, ::-1].cumsum(axis=1)[:, ::-1]

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k members of largest score (ties: smaller id), without those whose id is `own`."""
        others = np.flatnonzero(self.ids != own)
        used = np.flatnonzero(query)
        if len(others) <= k or not len(used):
            return self._exact(others, query, k)
        weights, size = query[used], len(self.ids)
        most = int(np.abs(weights).max()) * self.largest
        down, sums, done = weights > 0, np.zeros(size, dtype=np.int64), np.zeros(len(used), dtype=np.int64)
        mine = np.flatnonzero(self.ids == own)
        for cut in CUTS:
            least = int(np.floor(cut * most)) if cut > -1 else -most - 1
            # Levels that may hold a share of `least` or more, from the list's front, or its back for negative weights.
            edge = np.where(down, -(-least // weights), least // weights)
            level = np.clip(edge // self.step, -LEVELS - 1, LEVELS + 1) + LEVELS + 1
            reach = np.where(down, self.ends[used, level], size - self.ends[used, level + 1])
            for d, w, front, a, b in zip(used.tolist(), weights.tolist(), down.tolist(), done.tolist(), reach.tolist()):
                if b > a:
                    piece = slice(a, b) if front else slice(size - b, size - a)
                    np.add.at(sums, self.members[d, piece], self.packed[d, piece] * w + 1)
            done = np.maximum(done, reach)
            met = sums & ((1 << self.bits) - 1)
            bound = (sums >> self.bits) + (len(used) - met) * least
            bound[mine] = np.iinfo(np.int64).min
            leaders = np.argpartition(bound, size - k)[size - k :]
            proven = (self.x[leaders] @ query).min()
            possible = np.flatnonzero(bound >= proven)
            if len(possible) <= size // 4:  # from here, exact scores cost less than further segments
                break
        return self._exact(possible, query, k)

    def _exact(self, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores, ids = self.x[rows] @ query, self.ids[rows]
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first]


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k indexed vectors of largest inner product with each query: query_id, rank (from 1), vec_id, score.

    Ties go to the smaller vec_id.  Vectors with the query's own id don't
    count; with fewer than k others, all are returned.  Of queries that repeat
    an id, the one with the smallest vector is searched.  An empty index or
    query set gives no rows.

    Every group of 1,024 queries meets every block of 16,384 vectors in a task
    of its own, so memory stays bounded and work spreads evenly.
    """
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("x").alias("query"))
    groups = max(1, -(-queries.count() // PER_GROUP))
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    tasks = min(3 * groups * blocks, MOST_TASKS)

    def meet(postings: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if postings.num_rows and asked.num_rows:
            postings = postings.sort_by("dimension")
            ids = np.asarray(postings.column("vec_ids")[0].values)
            block = Block(as_matrix(postings.column("members"), len(ids)), as_matrix(postings.column("impacts"), len(ids)), ids)
            for own, query in zip(asked.column("query_id").to_pylist(), as_matrix(asked.column("query"), postings.num_rows)):
                best, scores = block.best(own, query, k)
                found.append((np.full(len(best), own), best, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    key = ["block", "group"]
    lists = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(tasks, *key)
    dealt = queries.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(tasks, *key)
    found = lists.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
