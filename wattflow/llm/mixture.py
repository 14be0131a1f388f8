"""Mixing sources to target weights by capped water-filling.

Sources share the corpus size in proportion to their weights, but none gives
more than `most_epochs` times its own size: what it cannot give is shared again
by weight among the others.  Each source then gives every document a whole
number of times, and once more the documents that come first in a seeded order,
up to the one that exceeds the target.  What is then missing is filled up from
the next FILLERS documents, each taken if it still fits.  Documents are always
taken whole.

A null source is a source of its own, null and blank texts have size 0, and a
source with nothing else gives nothing.  An empty table gives an empty mix.
Rows that repeat a doc_id are taken alike.  The mix has a column `repetition`,
which takes the place of one of that name in the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from wattflow.sources.storage import write_table

MOST_EPOCHS = 3
SEED = 20250101
WORD = r"[^\x20\x09-\x0D]++"
#: Parts of each source's seeded order; running totals are taken over parts first, then within one.
PARTS = 4096
FILLERS = 200


def text_size(text: Column) -> Column:
    """Number of words divided by white space."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, ... by a source's rank."""
    return (rank - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight=cyclic_weight, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """source, source_size, target from one row of (source, size) per document.

    Sources fill up in the order of capacity per weight.  After the first k are
    full, the water level of the others is the rest of the total per unit of
    the rest of the weight; a source's target is the level or its capacity,
    whichever is less.  One row per source goes through these windows.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("weight", weight(F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))).cast("double"))
    capacity = F.col("source_size") * most_epochs
    filling = W.orderBy(capacity / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filling.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(capacity).over(before), F.lit(0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = ranked.withColumn("level", rest / rest_weight).withColumn("full", capacity / F.col("weight") <= F.col("level"))
    level = F.min(F.when(~F.col("full"), F.struct(capacity / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), capacity.cast("double")).otherwise(F.least(capacity.cast("double"), level * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def mixing_plan(documents: DataFrame, seed: int = SEED, most_epochs: int = MOST_EPOCHS) -> tuple[DataFrame, DataFrame]:
    """Per source: source_size, target, whole repetitions, and the document before which the last one ends; and the documents that fill up the last one."""
    spark = documents.sparkSession
    sizes = write_table(documents.select("doc_id", F.col("source").cast("string").alias("source"), text_size(F.col("text")).alias("size")), spark, "document-sizes")
    targets = source_targets(sizes, most_epochs=most_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = write_table(targets.withColumn("whole", whole.cast("bigint")).withColumn("missing", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint")), spark, "source-targets")

    drawn = sizes.select("source", "size", "doc_id", _draw(seed).alias("draw")).withColumn("part", F.pmod(F.shiftrightunsigned("draw", 52), F.lit(PARTS)))
    parts = drawn.groupBy("source", "part").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(W.partitionBy("source").orderBy("part"))
    last_part = (
        parts.withColumn("upto", running)
        .join(targets.select(F.col("source").alias("s"), "missing"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("upto") - F.col("words") < F.col("missing")) & (F.col("upto") >= F.col("missing")))
        .select("s", F.col("part").alias("cut_part"), (F.col("missing") - F.col("upto") + F.col("words")).alias("needed"))
    )
    inside = F.sum("size").over(W.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(W.unboundedPreceding, 0))
    cut = (
        drawn.join(last_part, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("cut_part")))
        .withColumn("upto", inside)
        .where((F.col("upto") - F.col("size") < F.col("needed")) & (F.col("upto") >= F.col("needed")))
        .select("s", F.col("part").alias("cut_part"), F.col("draw").alias("cut_draw"), F.col("doc_id").alias("cut_id"), (F.col("needed") - F.col("upto") + F.col("size")).alias("cut_words"))
    )
    cut = write_table(cut, spark, "mixture-cuts")
    onward = drawn.join(cut.withColumnRenamed("s", "from"), F.col("source").eqNullSafe(F.col("from")) & (F.struct("part", "draw", "doc_id") >= F.struct("cut_part", "cut_draw", "cut_id")))
    following = onward.withColumn("place", F.row_number().over(W.partitionBy("source").orderBy("draw", "doc_id"))).where(F.col("place") <= FILLERS)
    waiting = following.groupBy("source").agg(F.first("cut_words").alias("left"), F.array_sort(F.collect_list(F.struct("place", "size", "draw", "doc_id"))).alias("documents"))
    start = F.struct("left", F.slice("documents", 1, 0).alias("taken"))
    fits = lambda state, d: F.struct((state["left"] - d["size"]).alias("left"), F.concat(state["taken"], F.array(d)).alias("taken"))
    filled = F.aggregate("documents", start, lambda state, d: F.when(d["size"] <= state["left"], fits(state, d)).otherwise(state))
    fillers = waiting.select(F.explode(filled["taken"]).alias("d")).select(F.col("d.draw").alias("fill_draw"), F.col("d.doc_id").alias("fill_id")).distinct()
    return targets.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "missing", "cut_words"), write_table(fillers, spark, "mixture-fillers")


def _with_plan(documents: DataFrame, plan: DataFrame, fillers: DataFrame, seed: int) -> DataFrame:
    """row (the document), size, plan (its source's), and whether it is taken once `more` than its source's whole repetitions."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col("source").cast("string").alias("document_source"), text_size(F.col("text")).alias("size"), _draw(seed).alias("draw"))
    planned = rows.join(plan.select(F.struct("*").alias("plan")), F.col("document_source").eqNullSafe(F.col("plan.source")))
    part = F.pmod(F.shiftrightunsigned("draw", 52), F.lit(PARTS))
    place, cut = F.struct(part, "draw", "row.doc_id"), F.struct("plan.cut_part", "plan.cut_draw", "plan.cut_id")
    more = (F.col("size") > 0) & F.col("plan.cut_part").isNotNull() & ((place < cut) | F.col("fill_draw").isNotNull())
    planned = planned.join(fillers, (F.col("draw") == F.col("fill_draw")) & F.col("row.doc_id").eqNullSafe(F.col("fill_id")), "left")
    return planned.select("row", "size", "plan", more.cast("bigint").alias("more"))


def mixing_report(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words that the mix takes."""
    narrow = documents.select("doc_id", "source", "text")
    taken = (F.col("plan.whole") + F.col("more")) * F.col("size")
    return _with_plan(narrow, *mixing_plan(narrow, seed), seed).select("row.doc_id", "size", "plan.source_size", "plan.target", taken.alias("taken"))


def mix_sources(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns and the number of its `repetition`."""
    planned = _with_plan(documents, *mixing_plan(documents, seed), seed)
    times = F.col("plan.whole") + F.col("more")
    copies = planned.where(times > 0).withColumn("repetition", F.explode(F.sequence(F.lit(1).cast("bigint"), times)))
    return copies.select(*[F.col(f"row.`{c}`") for c in documents.columns if c != "repetition"], "repetition")
