"""Dropping lines that recur across documents, with levelled runs of line keys.

A line's key is the line without white space at its ends and with A-Z in lower
case.  A line goes when its key has at least `least_chars` characters and at
least `least_documents` documents hold it, unless the document is the last one
that holds it.  Documents therefore come in batches from the largest doc_id
down: whatever key an earlier batch had is a repetition.

`LineRuns` keeps the keys seen so far in sorted runs.  Every batch is anti-joined
with the runs and adds what is new as a run of the lowest level; a full level is
merged into one run of the next.

A null or empty text is one empty line.  Equal keys within a document count
once.  A row without a doc_id counts as a document but is never the last one
while a row with an id holds the line.  Other columns are kept as they are.
No documents, or only short lines, give the documents back unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattflow.llm.lookup import look_up
from wattflow.llm.tokens import slices
from wattflow.sources.storage import PassingTable, write_table

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
BATCHES = 6
RUNS_PER_LEVEL = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), UPPER, LOWER)


class LineRuns:
    """Sorted runs of (key hash, last doc_id, lines), level by level; no key is in two of them."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL) -> None:
        self.spark, self.runs_per_level = spark, runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add the keys of a batch of (high, low, doc_id, lines) that no run has yet, each with its largest doc_id."""
        keys = lines.groupBy("high", "low").agg(F.max("doc_id").alias("last"), F.max("lines").alias("lines"))
        for run in self.runs():
            keys = keys.join(run, ["high", "low"], "left_anti")
        self._store(0, keys)

    def _store(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(write_table(run.sortWithinPartitions("high", "low"), self.spark, f"line-run-{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._store(level + 1, reduce(DataFrame.union, full).repartition("high", "low"))

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]


def _recurring_lines(documents: DataFrame, least_chars: int, least_documents: int) -> DataFrame:
    """(high, low, doc_id, row_id, at, lines, batch) of each line that enough documents hold.

    `lines` counts all lines of the key, `batch` numbers ranges of doc_id from the largest down.
    """
    spark = documents.sparkSession
    lines = documents.select("doc_id", "row_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).select("doc_id", "row_id", "at", line_key(F.col("line")).alias("key"))
    step = PassingTable(spark, "line-keys")
    hashed = step.write(lines.where(F.length("key") >= least_chars).select("doc_id", "row_id", "at", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")))
    held = hashed.groupBy("high", "low", "row_id").agg(F.count("*").alias("lines")).groupBy("high", "low").agg(F.count("*").alias("documents"), F.sum("lines").alias("lines"))
    held = write_table(held.where(F.col("documents") >= least_documents).drop("documents"), spark, "recurring-keys")
    total, bounds = hashed.agg(F.count("*"), F.percentile_approx("doc_id", [at / BATCHES for at in range(1, BATCHES)])).first()
    batch = sum(((F.coalesce(F.col("doc_id") <= bound, F.lit(True))).cast("int") for bound in bounds or []), F.lit(0))
    found = look_up(hashed, held, ["high", "low"], "lines", total, "row_id").where("found is not null")
    recurring = write_table(found.select("high", "low", "doc_id", "row_id", "at", "found.lines", batch.alias("batch")), spark, "recurring-lines", ["batch"])
    step.clear()
    return recurring


def mark_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each document as a struct `row` of its columns but text, with n_lines, n_dropped and the text `kept`, null if it was null."""
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    row_id = F.xxhash64("doc_id", F.coalesce(text, F.lit("")))
    recurring = _recurring_lines(documents.select("doc_id", row_id.alias("row_id"), text.alias("text")), least_chars, least_documents)
    runs = LineRuns(spark)
    for batch in range(BATCHES):
        runs.add(recurring.where(F.col("batch") == batch))
    lasts = reduce(DataFrame.union, runs.runs())
    repeated = look_up(recurring, lasts, ["high", "low"], "lines", recurring.count(), "row_id").where(~F.col("doc_id").eqNullSafe(F.col("found.last")))
    dropped = repeated.groupBy("row_id").agg(F.collect_set("at").alias("dropped"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"), text.alias("text"), row_id.alias("row_id"))
    beside = rows.join(dropped, "row_id", "left").select("row", "text", "dropped")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            totals, gone, kept = [], [], []
            for text, out in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
                every, out = (text or "").split("\n"), set(out or ())
                totals.append(len(every))
                gone.append(len(out))
                kept.append("\n".join(line for at, line in enumerate(every) if at not in out) if out else text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], names=["row", "n_lines", "n_dropped", "kept"])

    return beside.mapInArrow(cut, beside.select("row", F.lit(0).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_dropped"), F.col("text").alias("kept")).schema)


def drop_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents with repeated lines taken out of their text; texts that lose nothing stay as they are."""
    marked = mark_repeated_lines(documents, least_chars, least_documents)
    return marked.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def repeated_line_report(documents: DataFrame) -> DataFrame:
    """One row per document: its lines, how many go, and a digest of the text that stays."""
    return mark_repeated_lines(documents.select("doc_id", "text")).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("kept", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
