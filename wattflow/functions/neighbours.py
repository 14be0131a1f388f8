"""What came before a row in its group, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, key: str, instant: str, order: list[str], values: dict[str, Column]) -> DataFrame:
    """`rows` with, per name in `values`, the last non-null value among the earlier rows of the same key.

    Rows are ordered by `instant`, then by `order`.  Each month of a key is
    sorted on its own; what it leaves to the next months travels through a
    summary of one row per key and month, so a key holding a large share of all
    rows is spread over many tasks.
    """
    rows = rows.withColumn("_month", F.date_trunc("month", instant)).withColumns({f"_{n}": v for n, v in values.items()})
    place = F.struct(instant, *order)
    earlier = Window.partitionBy(key, "_month").orderBy(instant, *order).rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(key, "_month").agg(*[F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), place)).alias(f"_{n}") for n in values])
    past = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(key, "_month", *[F.last(f"_{n}", ignorenulls=True).over(past).alias(f"_carried_{n}") for n in values])
    near = rows.withColumns({n: F.last(f"_{n}", ignorenulls=True).over(earlier) for n in values})
    joined = near.join(carried, [key, "_month"])
    return joined.withColumns({n: F.coalesce(n, f"_carried_{n}") for n in values}).drop("_month", *[f"{p}{n}" for n in values for p in ("_", "_carried_")])
