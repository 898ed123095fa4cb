"""Remove lines that many sites share, such as notices, menus and licence texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import attach, flag_maybe, key_filter, stash

MIN_SITES = 10
#: Sketches have 2^SKETCH_LOG registers; their standard error is 1.04 / sqrt(2^SKETCH_LOG).
SKETCH_LOG = 10


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines on at least `min_sites` distinct sites; `lines` has columns line and site.

    A sketch of the sites of each line is merged by aggregation.  Where its
    estimate is within three standard errors of the threshold, the distinct
    sites are counted exactly.
    """
    margin = 3 * 1.04 / 2 ** (SKETCH_LOG / 2) * min_sites
    spread = stash(
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), F.hll_sketch_agg("site", F.lit(SKETCH_LOG)).alias("sites"))
        .where(F.col("n") >= min_sites)
        .select("line", F.hll_sketch_estimate("sites").alias("estimate"))
        .where(F.col("estimate") >= min_sites - margin)
    )
    clear = spread.where(F.col("estimate") > min_sites + margin).select("line")
    close = spread.where(F.col("estimate") <= min_sites + margin).select("line")
    likely = flag_maybe(lines, F.col("line"), stash(key_filter(close, "line")), "close").where("close").select("line", "site").distinct()
    exact = likely.join(close, "line", "left_semi").groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    return clear.union(exact)


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: doc_id, text without shared lines, n_lines, n_removed.

    Lines compare without the blanks around them; blank lines always stay.
    Rows without a site count towards no line's spread but are cleaned as
    well.  A null text stays null and has no lines.  doc_id should be unique
    and not null; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.col(site).alias("site"))
    keys = F.transform(F.split("text", "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))
    lines = stash(docs.select("doc_id", "site", F.posexplode(keys).alias("at", "line")).where("line is not null"))
    shared = stash(shared_lines(lines, min_sites))
    found = flag_maybe(lines, F.col("line"), stash(key_filter(shared, "line")), "shared").where("shared").join(shared, "line", "left_semi")
    gone = stash(found.groupBy("doc_id").agg(F.collect_set("at").alias("gone")))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda x, i: ~F.array_contains("gone", i))
    return attach(docs.drop("site"), gone).select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("gone").isNotNull(), F.size("gone")), F.lit(0)).cast("long").alias("n_removed"),
    )
