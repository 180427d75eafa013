"""Mixing sources to target weights, with DataFrame operations only.

Every document gets a random key from a hash.  Within its source, documents are ordered by key;
the leading bits of the key cut a source into many ranges of like size, so a source that holds most
of the corpus is sorted and summed by many tasks.  Range totals give each range its offset, and so
each document knows how many words of its source come before it.  A source's words are taken in that order until its
budget is spent, from the start again once all are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lotlens.sources.storage import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"
#: Leading bits of the key that name a document's range within its source.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide ``share`` times all
    words.  No target exceeds ``most`` times its source's size; what is above goes to the other
    sources by weight, again and again.  The bound that all this settles on is found at once: with
    sources ordered by how soon they fill up, it is the largest share per weight left after the first k have filled up.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((turn - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("source_no", turn).withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    every = W.partitionBy(F.lit(0))
    earlier = every.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(W.unboundedPreceding, -1)

    def left(total: Column, name: str) -> Column:
        return total - F.coalesce(F.sum(name).over(earlier), F.lit(0.0))

    level = left(F.sum("source_size").over(every) * share, "limit") / left(F.sum("weight").over(every), "weight")
    sources = sources.withColumn("level", level)
    target = F.least("limit", F.max("level").over(every) * F.col("weight"))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _budgets(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    whole: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Words taken from each row.  The document at a budget's end is cut there; with ``whole`` it
    is taken in full or not at all, whichever is nearer."""
    text = F.col(text_col)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(id_col, text_col).alias("key"))
    )
    targets = source_targets(sizes, weights, share, most)
    rows = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    rows = rows.withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))

    ranges = rows.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
    before = W.partitionBy("source_no").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.select("source_no", "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("offset"))
    within = W.partitionBy("source_no", "range").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = rows.withColumn("upto", F.sum("size").over(within)).join(ranges, ["source_no", "range"])

    start = F.col("offset") + F.col("upto") - F.col("size")
    budget = F.floor("target")
    per_epoch = F.greatest("source_size", F.lit(1))
    spare = budget % per_epoch - start
    last = F.when(spare * 2 > F.col("size"), F.col("size")).otherwise(0) if whole else F.greatest(F.lit(0), F.least("size", spare))
    taken = F.floor(budget / per_epoch) * F.col("size") + last
    return rows.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "key")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Choose how many words of each document go into a mix that meets each source's target.

    Takes the options of ``_budgets``.  Returns one row per row of ``docs``: ``doc_id``, ``size`` (words of
    the text, null: 0), ``source_size``, ``target`` (see ``source_targets``) and ``taken`` (words
    taken, repeats counted; with a whole-number ``most``, at most that many times ``size``).
    Reruns agree.  Other columns of ``docs`` are not read.
    """
    return _budgets(docs, **options).drop("key")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as its source's target asks for.

    Documents are taken whole.  Those without words are left out, since no budget counts them.
    """
    chosen = _budgets(docs, id_col=id_col, text_col=text_col, whole=True, **options).where("taken > 0")
    copies = chosen.groupBy(F.col("key").alias("_key")).agg(F.max(F.expr("taken div size")).alias("_copies"))
    rows = docs.withColumn("_key", F.xxhash64(id_col, text_col)).join(copies, "_key")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)
