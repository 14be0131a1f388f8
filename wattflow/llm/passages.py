"""Passages that documents share, found from sparse suffixes.

Only suffixes at content-selected positions are kept: of each `SPREAD`
consecutive words, the one at which the hash of the next words is smallest.
Every shared passage of `PASSAGE` words has such a position with `HEAD` words
after it.  Where a head recurs, all passages of `PASSAGE` words around it are
looked up in the whole corpus, so every document that has one is found.

Listing each pair of documents would grow with the square of a group.  Instead
a passage has a `class_id`, which stands for the set of documents that have it:
these are exactly the documents with a passage of that class.

Null and blank texts share nothing.  Rows that repeat a doc_id are one document;
rows without a doc_id are compared as one document, reported without an id.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattflow.llm.recurring import ASKED, answer, ask, in_chunks, sliding_minimum, smallest_owners, unpack
from wattflow.llm.tokens import mix, window_hashes, words

PASSAGE = 50
SPREAD = 20
HEAD = PASSAGE - SPREAD + 1
SEED_WORDS = 8
NOBODY = (1 << 63) - 1
#: A set of documents is the sum of their hashes above two bits: rows without a doc_id are in it, and several others are.
UNNAMED, SEVERAL, FLAGS = np.uint64(1), np.uint64(2), np.uint64(3)


def _passages(table: pa.Table):
    """The chunk's words, the first word of each passage, the kept suffix in it, and its document."""
    w = words(table.column("text"))
    starts = w.window_starts(PASSAGE)
    if not len(starts):
        return w, starts, starts, np.zeros(0, np.int64)
    seeds = window_hashes(w.hashes, np.arange(len(w.hashes) - SEED_WORDS + 1), SEED_WORDS)
    least = sliding_minimum(seeds, SPREAD)[starts]
    offset = np.zeros(len(starts), np.int64)
    for at in range(SPREAD - 1, -1, -1):
        offset[seeds[starts + at] == least] = at
    return w, starts, starts + offset, table.column("doc_id").to_numpy()[np.searchsorted(w.first, starts, "right") - 1]


def _union(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Unions of consecutive sets that have no named document in common."""
    sets = sets.view(np.uint64)
    named = sets & ~FLAGS
    flags = np.bitwise_or.reduceat(sets & FLAGS, first)
    several = np.add.reduceat((named != 0).astype(np.int64), first) > 1
    return (np.add.reduceat(named, first) | flags | np.where(several, SEVERAL, np.uint64(0))).view(np.int64)


def _holders(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and the set of documents that have each."""
    if not len(hashes):
        return hashes, owners
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))
    hashes, owners = hashes[new], owners[new]
    alone = np.where(owners == NOBODY, UNNAMED, mix(owners.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) & ~FLAGS)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[first], _union(alone, first)


def shared_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, stop, class_id): words start to stop of a document, every `PASSAGE` of which the documents of the class have."""
    dealt, chunks = in_chunks(documents.select("doc_id", "text"))
    # All rows of a document go to one chunk, which then counts it once.
    dealt = dealt.withColumn("chunk", F.when(F.col("doc_id") == NOBODY, F.col("chunk")).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(chunks))))
    number = lambda table: table.column("chunk")[0].as_py()

    def heads(table: pa.Table) -> pa.Table:
        w, _, kept, _ = _passages(table)
        return ask(number(table), chunks, np.unique(window_hashes(w.hashes, np.unique(kept), HEAD)))

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        w, starts, kept, owners = _passages(table)
        hashes = window_hashes(w.hashes, kept, HEAD)
        distinct, _, several = smallest_owners(hashes, owners)
        recurring = np.isin(hashes, np.union1d(distinct[several], unpack(answers)[0]))
        return ask(number(table), chunks, *_holders(window_hashes(w.hashes, starts[recurring], PASSAGE), owners[recurring]))

    def locate(table: pa.Table, answers: pa.Table) -> pa.Table:
        w, starts, _, owners = _passages(table)
        hashes = window_hashes(w.hashes, starts, PASSAGE)
        distinct, sets = _holders(hashes, owners)
        elsewhere, everywhere = unpack(answers)
        sets[np.searchsorted(distinct, elsewhere)] = everywhere
        sets = sets[np.searchsorted(distinct, hashes)]
        flags = sets.view(np.uint64) & FLAGS
        shared = np.flatnonzero((flags >= SEVERAL) | ((flags == UNNAMED) & (sets.view(np.uint64) > FLAGS)))
        starts, sets, owners = starts[shared], sets[shared], owners[shared]
        new = np.append(True, (starts[1:] != starts[:-1] + 1) | (sets[1:] != sets[:-1]))[: len(starts)]
        last = np.append(new[1:], True)[: len(starts)]
        begin = w.first[np.searchsorted(w.first, starts[new], "right") - 1]
        return pa.table({"doc_id": pa.array(owners[new], pa.int64()), "start": pa.array(starts[new] - begin, pa.int64()), "stop": pa.array(starts[last] + PASSAGE - begin, pa.int64()), "class_id": pa.array(sets[new], pa.int64())})

    by_chunk = dealt.groupBy("chunk")
    recurring = answer(by_chunk.applyInArrow(heads, ASKED))
    held = answer(by_chunk.cogroup(recurring.groupBy("chunk")).applyInArrow(candidates, ASKED), _union)
    found = by_chunk.cogroup(held.groupBy("chunk")).applyInArrow(locate, "doc_id long, start long, stop long, class_id long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NOBODY)))


def passage_holders(report: DataFrame) -> DataFrame:
    """(class_id, doc_id): the documents that have the passages of each class, from a report."""
    return report.select(F.explode(F.array_distinct("passages.class_id")).alias("class_id"), "doc_id")


def shared_passage_report(documents: DataFrame) -> DataFrame:
    """One row for each document that shares a passage: the shared words as spans, their total, and the passages with their classes."""
    found = shared_passages(documents).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop", "class_id"))).alias("passages"))
    empty = F.array().cast("array<struct<start:bigint,stop:bigint>>")

    def extend(spans, span):
        last = F.element_at(spans, -1)
        joined = F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(F.struct(last.start.alias("start"), F.greatest(last.stop, span.stop).alias("stop"))))
        return F.when((F.size(spans) > 0) & (F.get(spans, F.size(spans) - 1).stop >= span.start), joined).otherwise(F.concat(spans, F.array(span)))

    spans = F.aggregate(F.transform("passages", lambda p: F.struct(p.start.alias("start"), p.stop.alias("stop"))), empty, extend)
    return found.select("doc_id", spans.alias("spans"), "passages").select("doc_id", "spans", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.stop - s.start).alias("n_shared"), "passages")
