"""Ranking all documents for a set of items, the wrong way round: documents search for items.

The items are few and the documents many, so the inverted index is built over
the items' terms and sent to every task.  Each document's terms are looked up
in it once, which scores the document for all items at the same time.  A task
keeps the best documents of each item in a bounded heap; the heaps are merged.
Two passes read the documents: one for the statistics, one for the scores.

Null and empty texts have no terms; as documents they are never found, as items
they find nothing.  Rows of one item_id are parts of one item.  Each document
row is ranked by itself; a missing doc_id counts as the largest.  Other columns
are ignored.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from wattflow.llm.tokens import ALPHANUMERIC, Words, slices, words

BEST = 10
#: Items are indexed in blocks of about so much text, each sent to the tasks by itself.
BLOCK_BYTES = 8 << 20
#: Scores computed at once, documents times items.
CELLS = 1 << 21
#: Heaps are merged in so many parts first.
PARTS = 256
_LAST = (1 << 63) - 1


@dataclass
class ItemIndex:
    """For each term the items that have it, and how often."""

    names: list
    terms: np.ndarray  # hashes in ascending order
    first: np.ndarray  # first posting of each term; one more entry than terms
    items: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, table: pa.Table) -> ItemIndex:
        w = words(table.column("text").combine_chunks(), ALPHANUMERIC, lower=True)
        ids = table.column("item_id").to_pylist()
        names = list(dict.fromkeys(ids))
        number = {name: at for at, name in enumerate(names)}
        owners = np.array([number[i] for i in ids], np.int64)[w.owners()]
        terms, of_word = np.unique(w.hashes, return_inverse=True)
        pairs, counts = np.unique(of_word * max(1, len(names)) + owners, return_counts=True)
        return cls(names, terms, np.searchsorted(pairs, np.arange(len(terms) + 1) * max(1, len(names))), pairs % max(1, len(names)), counts)

    def occurrences(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, count) for each indexed term of each text, ordered by text."""
        at = np.minimum(np.searchsorted(self.terms, w.hashes), len(self.terms) - 1)
        known = self.terms[at] == w.hashes
        pairs, counts = np.unique(w.owners()[known] * len(self.terms) + at[known], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), counts


@dataclass
class Statistics:
    """What scores depend on besides the document: number and length of all documents, weight per term."""

    documents: int
    length: int
    weights: np.ndarray


def _statistics(documents: DataFrame, index: ItemIndex, shared) -> Statistics:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, texts, length = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in slices(batches):
            w = words(batch.column("text"), ALPHANUMERIC, lower=True)
            texts, length = texts + int((np.diff(w.first) > 0).sum()), length + len(w.hashes)
            holders += np.bincount(shared.value.occurrences(w)[1], minlength=len(holders))
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": np.append(found, [-1, -2]), "number": np.append(holders[found], [texts, length])})

    counted = dict(documents.mapInArrow(count, "term bigint, number bigint").groupBy("term").agg(F.sum("number")).collect())
    number = counted.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * number + 2) / (2 * counted.get(term, 0) + 1))) for term in range(len(index.terms))]
    return Statistics(number, counted.get(-2, 0), np.array(weights, np.int64))


def scores(index: ItemIndex, known: Statistics, w: Words) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of texts (rows) for items (columns), in blocks with the first text of each."""
    text, term, count = index.occurrences(w)
    norm = 25 + 75 * np.diff(w.first) * known.documents // max(1, known.length)
    part = known.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[text]))
    texts, step = len(w.first) - 1, max(1, CELLS // len(index.names))
    for begin in range(0, texts, step):
        a, b = np.searchsorted(text, [begin, begin + step])
        size = (index.first[1:] - index.first[:-1])[term[a:b]]
        which = np.repeat(np.arange(a, b), size)
        posting = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + index.first[term[which]]
        block = np.zeros((min(step, texts - begin), len(index.names)), np.int64)
        np.add.at(block.reshape(-1), (text[which] - begin) * len(index.names) + index.items[posting], part[which] * index.counts[posting])
        yield begin, block


class Heaps:
    """The best documents of each item so far."""

    def __init__(self, items: int, most: int) -> None:
        self.most = most
        self.least = np.ones(items, np.int64)  # a score below this cannot enter
        self.item = self.score = self.doc_id = np.zeros(0, np.int64)

    def add(self, block: np.ndarray, doc_ids: np.ndarray) -> None:
        row, item = np.nonzero(block >= self.least)
        if not len(row):
            return
        item, score, doc_id = np.append(self.item, item), np.append(self.score, block[row, item]), np.append(self.doc_id, doc_ids[row])
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.most
        self.item, self.score, self.doc_id = item[kept], score[order[kept]], doc_id[order[kept]]
        full = place[kept] == self.most - 1
        self.least[self.item[full]] = self.score[full]


def _search_block(documents: DataFrame, items: pa.Table, most: int, item_type: str) -> DataFrame | None:
    index = ItemIndex.build(items)
    if not len(index.terms):
        return None
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(index)
    known = context.broadcast(_statistics(documents, index, shared))
    id_type = items.schema.field("item_id").type

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps = Heaps(len(index.names), most)
        for batch in slices(batches):
            doc_ids = batch.column("doc_id").to_numpy()
            for begin, block in scores(index, known.value, words(batch.column("text"), ALPHANUMERIC, lower=True)):
                heaps.add(block, doc_ids[begin : begin + len(block)])
        yield pa.RecordBatch.from_arrays([pa.array([index.names[i] for i in heaps.item], id_type), pa.array(heaps.doc_id), pa.array(heaps.score)], ["item_id", "doc_id", "score"])

    return documents.mapInArrow(rank, f"item_id {item_type}, doc_id bigint, score bigint").withColumn("part", F.pmod(F.spark_partition_id(), F.lit(PARTS)))


def rank_documents(documents: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """item_id, rank, doc_id, score of the `most` best documents of each item."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = items.select("item_id", F.col("text").cast("string").alias("text"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    item_type = rows.schema["item_id"].dataType.simpleString()
    best = documents.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id bigint, score bigint, part int")
    for block in range(blocks):
        found = _search_block(texts, rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow(), most, item_type)
        best = best if found is None else best.unionByName(found)
    order = [F.col("score").desc(), "doc_id"]
    for keys in (["item_id", "part"], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(W.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "score")
