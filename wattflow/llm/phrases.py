"""Removing phrases that an earlier document already has.

A phrase is `PHRASE` consecutive words.  First, short anchors chosen by content
show which phrases can recur at all; their full hashes then confirm which do,
and which document has each first.  Every chunk of documents joins neighbouring
confirmed phrases to passages, compiles these into Aho-Corasick automata, in
shards of bounded size, and streams its documents through them.  Words covered
by an occurrence go if documents with a smaller doc_id have all its phrases.

Null and blank texts have no words.  Rows that repeat a doc_id don't remove
each other's phrases; a row without a doc_id comes after all others.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattflow.llm.recurring import ASKED, answer, ask, in_chunks, sliding_minimum, smallest_owners, unpack
from wattflow.llm.tokens import Words, joined, window_hashes, words

PHRASE = 13
ANCHOR = 5
#: Most phrases in one passage: automata grow with their patterns' total length and are as deep as the longest.
PASSAGE = 64
#: Passages in one automaton.
SHARD = 10_000


def _phrases(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's words, and for each phrase its first word, its anchor and its document."""
    w = words(table.column("text"))
    starts = w.window_starts(PHRASE)
    every = np.arange(max(0, len(w.hashes) - ANCHOR + 1))
    anchors = sliding_minimum(window_hashes(w.hashes, every, ANCHOR), PHRASE - ANCHOR + 1)[starts] if len(starts) else np.zeros(0, np.uint64)
    owners = table.column("doc_id").to_numpy()[np.searchsorted(w.first, starts, "right") - 1]
    return w, starts, anchors, owners


def _known(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each hash in the sorted `known`, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _spelled(hashes: np.ndarray) -> tuple[str, int]:
    """Words as one string of equally many letters each, from a small alphabet.

    An automaton looks through a node's branches one by one, so a letter has few
    values; a word's first letter is marked, so that no match begins inside one.
    """
    vocabulary, number = np.unique(hashes, return_inverse=True)
    width = max(1, -(-len(vocabulary).bit_length() // 5))
    letters = np.empty((len(number), width), np.uint8)
    for at in range(width):
        letters[:, at] = ((number >> (5 * at)) & 31) + (64 if at else 32)
    return letters.tobytes().decode("latin-1"), width


def _passages(starts: np.ndarray) -> np.ndarray:
    """Where passages begin among the phrases: neighbouring phrases form one, of at most `PASSAGE` phrases."""
    if not len(starts):
        return starts
    run = np.flatnonzero(np.append(True, np.diff(starts) != 1))
    place = np.arange(len(starts)) - np.repeat(run, np.diff(np.append(run, len(starts))))
    return np.flatnonzero(place % PASSAGE == 0)


def _occurrences(w: Words, table: pa.Table, starts: np.ndarray, first_owner: np.ndarray) -> np.ndarray:
    """Words to remove: those in any occurrence of a passage whose phrases all have a smaller doc_id.

    starts: every phrase that a smaller doc_id has; first_owner: the smallest one.
    """
    letters, width = _spelled(w.hashes)
    doc_ids = table.column("doc_id").to_numpy()
    begins = _passages(starts)
    sizes = np.diff(np.append(begins, len(starts))) + PHRASE - 1
    latest = np.maximum.reduceat(first_owner, begins) if len(begins) else first_owner
    passages = {letters[at * width : (at + size) * width]: (owner, size) for at, size, owner in zip(starts[begins].tolist(), sizes.tolist(), latest.tolist())}
    known = list(passages.items())
    covered = np.zeros(len(w.hashes) + 1, np.int64)
    for shard in range(0, len(known), SHARD):
        automaton = ahocorasick.Automaton()
        for passage, found in known[shard : shard + SHARD]:
            automaton.add_word(passage, found)
        automaton.make_automaton()
        for begin, end, doc_id in zip(w.first[:-1].tolist(), w.first[1:].tolist(), doc_ids.tolist()):
            if end - begin >= PHRASE:
                for at, (owner, size) in automaton.iter(letters[begin * width : end * width]):
                    if owner < doc_id:
                        last = begin + at // width + 1
                        covered[last - size] += 1
                        covered[last] -= 1
    return np.cumsum(covered)[:-1] > 0


def mark_repeated_phrases(documents: DataFrame) -> DataFrame:
    """Each document as a struct `row` (without its text), with n_words, n_removed and the words `kept`."""
    dealt, chunks = in_chunks(documents)
    number = lambda table: table.column("chunk")[0].as_py()

    def anchors(table: pa.Table) -> pa.Table:
        return ask(number(table), chunks, np.unique(_phrases(table)[2]))

    def phrases(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({f.name: pa.array([], f.type) for f in asked_schema})
        w, starts, anchor, owners = _phrases(table)
        distinct, _, several = smallest_owners(anchor, owners)
        recurring = np.union1d(distinct[several], unpack(answers)[0])
        may = _known(anchor, recurring) >= 0
        found, least, _ = smallest_owners(window_hashes(w.hashes, starts[may], PHRASE), owners[may])
        return ask(number(table), chunks, found, least)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        w, starts, _, owners = _phrases(table)
        hashes = window_hashes(w.hashes, starts, PHRASE)
        distinct, least, _ = smallest_owners(hashes, owners)
        known, known_least = unpack(answers)
        order = np.argsort(known)
        at = _known(distinct, known[order])
        if len(known):
            least = np.where(at >= 0, np.minimum(least, known_least[order][at]), least)
        first = least[np.searchsorted(distinct, hashes)] if len(hashes) else owners
        late = np.flatnonzero(first < owners)
        gone = _occurrences(w, table, starts[late], first[late])
        total = np.concatenate([[0], np.cumsum(gone)])[w.first]
        return pa.table({"row": table.column("row"), "n_words": np.diff(w.first).astype(np.int64), "n_removed": np.diff(total).astype(np.int64), "kept": joined(w, ~gone)})

    asked_schema = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("owners", pa.binary())])
    by_chunk = dealt.groupBy("chunk")
    may_recur = answer(by_chunk.applyInArrow(anchors, ASKED))
    confirmed = answer(by_chunk.cogroup(may_recur.groupBy("chunk")).applyInArrow(phrases, ASKED))
    schema = dealt.select("row", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"), F.lit("").alias("kept")).schema
    return by_chunk.cogroup(confirmed.groupBy("chunk")).applyInArrow(remove, schema)


def repeated_phrase_report(documents: DataFrame) -> DataFrame:
    """One row per document: its words, how many go, and a digest of those that stay."""
    marked = mark_repeated_phrases(documents.select("doc_id", "text"))
    return marked.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
