"""Joining many rows with a table of one row per key when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Keys held by more than one row in so many are frequent; there can't be more frequent keys than this.
FREQUENT = 2000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], holders: str, total: int, spread: str) -> DataFrame:
    """Every row, with the table's row for its keys as struct `found` (null where there is none).

    `holders` is the table's count of rows per key and `total` the number of
    all rows.  Frequent keys are broadcast, of which there are FREQUENT at most,
    so their rows stay where they are; the others meet by a shuffle, in which
    the rows already served are dealt by column `spread`.  The table is read
    twice and should be a written one.
    """
    frequent = F.col(holders) * FREQUENT > total
    own = F.struct(*keys)
    often = table.where(frequent).select(own.alias("_often"), F.struct("*").alias("_found_often"))
    nowhere = F.lit(0).cast("bigint").alias("deal")
    seldom = table.where(~frequent).select(F.struct(*keys, nowhere).alias("_seldom"), F.struct("*").alias("_found_seldom"))
    served = F.col("_often").isNotNull()
    deal = F.when(served, F.xxhash64(spread).bitwiseOR(F.lit(1).cast("bigint"))).otherwise(nowhere)
    place = F.struct(*[F.when(~served, F.col(key)).alias(key) for key in keys], deal.alias("deal"))
    met = rows.join(F.broadcast(often), own == F.col("_often"), "left").withColumn("_place", place).join(seldom, F.col("_place") == F.col("_seldom"), "left")
    return met.select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce("_found_often", "_found_seldom").alias("found"))
