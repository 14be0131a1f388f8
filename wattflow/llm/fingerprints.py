"""SimHash fingerprints of documents and search within a Hamming radius.

Every word of a text votes with its 64-bit hash on each bit, longer words with
more weight; the fingerprint has a 1 where the ones win.  To search, the 64
bits are cut into blocks: fingerprints within the radius agree on at least some
of them, so one table per choice of blocks, keyed by those bits, finds all.

Null, empty and blank texts have the fingerprint 0.  Rows that repeat a doc_id
are one document, with the smallest of their texts; the report leaves out rows
without a doc_id, which have no place in its order.  Columns other than doc_id
and text are not read.
Only built-in functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from wattflow.sources.storage import write_table

RADIUS = 3
BLOCKS = 5
HEAVIEST = 12
_LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The keys and `bits`, the 64-bit fingerprint of column `text`; keys must be unique.

    One sum counts two bits at a time, in the halves of a long.
    """
    voted = texts.select(*keys, F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    weight = F.when(F.col("word") == "", 0).otherwise(F.least(F.length("word"), F.lit(HEAVIEST))).cast("bigint")
    votes = voted.select(*keys, F.xxhash64("word").alias("hash"), (weight * weight).alias("weight"))
    lanes = [F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"lane_{bit}") for bit in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *lanes)
    bits = F.lit(0).cast("bigint")
    for bit in range(32):
        low, high = F.col(f"lane_{bit}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"lane_{bit}", 32)
        for ones, at in ((low, bit), (high, bit + 32)):
            bits = bits.bitwiseOR(F.shiftleft((ones * 2 > F.col("total")).cast("bigint"), at))
    return counted.select(*keys, bits.alias("bits"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def search(queries: DataFrame, all_: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (query, found, distance) of distinct `bits` of both tables within the radius, each once.

    With `blocks` blocks, at least `blocks - radius` of them are equal in such a
    pair; there is one table for each choice of so many blocks.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    masks = [signed(sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)) for chosen in combinations(range(blocks), blocks - radius)]
    tabled = lambda frame, name: frame.select(F.col("bits").alias(name)).distinct().select(
        name, F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key")
    )
    differing = F.col("query").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    pairs = tabled(queries, "query").join(tabled(all_, "found"), ["table", "key"])
    return pairs.where((F.bit_count(differing) <= radius) & (first == F.col("table"))).select("query", "found", F.bit_count(differing).alias("distance"))


def _in_order(documents: DataFrame) -> DataFrame:
    """(doc_id, half, next_id): each document's half length and its successor by id, the first after the last.

    Ranges of ids are numbered and written; the last id of a range finds its
    successor in a table that has one row per range.
    """
    spark = documents.sparkSession
    sizes = documents.groupBy("doc_id").agg(F.min("text").alias("text")).select("doc_id", F.floor(F.length("text") / 2).cast("int").alias("half"))
    ids = write_table(sizes.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), spark, "document-ranges")
    over = W.orderBy("range")
    firsts = ids.groupBy("range").agg(F.min("doc_id").alias("first"))
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(over), F.min("first").over(W.partitionBy())).alias("after"))
    following = F.lead("doc_id").over(W.partitionBy("range").orderBy("doc_id"))
    return write_table(ids.withColumn("following", following).join(firsts, "range").select("doc_id", "half", F.coalesce("following", "after").alias("next_id")), spark, "document-order")


def fingerprint_report(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    In the edited text, the start of the next document takes the place of the
    second half.  `n_near` is the number of other documents within the radius,
    for every document whose id is divisible by 20.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    one_each = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    order = _in_order(texts)
    starts = one_each.withColumnRenamed("doc_id", "next_id").join(order, "next_id").select(F.col("doc_id").alias("owner"), "half", F.substring("text", F.lit(1), F.col("half")).alias("start"))
    edited = one_each.join(starts, F.col("doc_id") == F.col("owner")).withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("half")), "start"))
    versions = edited.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    marked = write_table(fingerprints(versions, ["doc_id", "n_chars", "edited_sha256", "version"]), spark, "fingerprints")

    own = marked.where("version = 0").drop("version")
    changed = marked.where("version = 1").select("doc_id", F.col("bits").alias("edited_bits"))
    after = order.select("doc_id", "next_id").join(own.select(F.col("doc_id").alias("next_id"), F.col("bits").alias("next_bits")), "next_id").drop("next_id")
    asked = F.col("doc_id") % 20 == 0
    holders = own.groupBy("bits").agg(F.count("*").alias("holders"))
    near = search(own.where(asked), own, radius).join(holders, F.col("found") == F.col("bits")).groupBy("query").agg(F.sum("holders").alias("near"))
    digits = lambda bits: F.lpad(F.lower(F.hex(bits)), 16, "0")
    return (
        own.join(changed, "doc_id")
        .join(after, "doc_id")
        .join(near, F.col("bits") == F.col("query"), "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            digits("bits").alias("fingerprint"),
            digits("edited_bits").alias("edited_fingerprint"),
            likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
            likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
            F.when(asked, F.col("near") - 1).alias("n_near"),
        )
    )
