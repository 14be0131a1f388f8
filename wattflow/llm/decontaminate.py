"""Finding and removing documents that hold passages of benchmark items.

Each bounded slice of the training documents becomes a suffix array over its
words.  Every suffix of every benchmark item is binary-searched in it, word by
word, which gives the longest verbatim match and all its locations.  A match
counts from `window` words on; an item shorter than that counts as a whole.

Null and empty texts have no words and are never contaminated.  Benchmark rows
without words find nothing; repeated benchmark rows count once, and an item
without an id is reported as the empty string.  Every document row is judged on
its own, so repeated rows get equal results.  Other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattflow.llm.tokens import ALPHANUMERIC, Words, slices, words

WINDOW = 10
BLOCK_CHARS = 32 << 20
SLICE_BYTES = 1 << 20


def _order(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (high, low), and where the pair differs from the one before."""
    n = len(high)
    bits = [max(1, int(x.max(initial=0)).bit_length()) for x in (high, low)] + [max(1, n.bit_length())]
    if sum(bits) <= 64:
        key = (((high.astype(np.uint64) << np.uint64(bits[1])) | low.astype(np.uint64)) << np.uint64(bits[2])) | np.arange(n, dtype=np.uint64)
        key.sort()
        order = (key & np.uint64((1 << bits[2]) - 1)).astype(np.int64)
        key >>= np.uint64(bits[2])
        new = np.ones(n, bool)
        new[1:] = key[1:] != key[:-1]
        return order, new
    order = np.lexsort((low, high))
    new = np.ones(n, bool)
    new[1:] = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    return order, new


@dataclass
class SuffixArray:
    """Suffixes of a word sequence in order, equal as far as `depth` words at least."""

    vocabulary: np.ndarray
    ids: np.ndarray  # the sequence, as positions in the vocabulary plus 1; 0 ends a text
    suffixes: np.ndarray

    @classmethod
    def build(cls, w: Words, depth: int) -> SuffixArray:
        vocabulary, found = np.unique(w.hashes, return_inverse=True)
        texts = len(w.first) - 1
        ids = np.zeros(len(found) + texts + 1, np.int64)
        ids[np.arange(len(found)) + w.owners()] = found + 1
        n = len(ids)
        suffixes, new = _order(ids, np.append(ids[1:], 0))
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank = np.empty(n, np.int64)
        rank[suffixes] = first
        done = 2
        while done < depth:
            size_one = new & np.append(new[1:], True)
            slots = np.flatnonzero(~size_one)
            if not len(slots):
                break
            members = suffixes[slots]
            after = rank[np.minimum(members + done, n - 1)]
            order, differs = _order(rank[members], after)
            suffixes[slots] = members[order]
            new[slots] = differs
            rank[suffixes[slots]] = slots[np.maximum.accumulate(np.where(differs, np.arange(len(slots)), 0))]
            done *= 2
        return cls(vocabulary, ids, suffixes)

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of words given by hash; -1 for a word that the sequence lacks."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, -1)

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray, right: bool) -> np.ndarray:
        """Binary search within each [low, high) for the first suffix whose word at `depth` is (not below | above) `word`."""
        low, high = low.copy(), high.copy()
        top = len(self.ids) - 1
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            there = self.ids[np.minimum(self.suffixes[np.minimum(middle, top)] + depth, top)]
            before = (there <= word) if right else (there < word)
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low

    def search(self, item_ids: np.ndarray, item_ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth, the item suffixes that match so many words and their range of suffixes here."""
        alive = np.arange(len(item_ids))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.ids))
        depth = 0
        while len(alive):
            more = alive + depth < item_ends[alive]
            alive, low, high = alive[more], low[more], high[more]
            word = item_ids[alive + depth]
            low, high = self._bound(low, high, depth, word, False), self._bound(low, high, depth, word, True)
            found = (low < high) & (word > 0)
            alive, low, high = alive[found], low[found], high[found]
            depth += 1
            if len(alive):
                yield depth, alive, low, high


@dataclass
class Items:
    """Benchmark items of one block: names, and the words of all in one sequence."""

    names: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    ends: np.ndarray  # for each word, where its item ends
    window: np.ndarray  # for each word, the words that make a window of its item

    @classmethod
    def of(cls, table: pa.Table, window: int) -> Items:
        w = words(table.column("text").combine_chunks(), ALPHANUMERIC, lower=True)
        owners = w.owners()
        return cls(np.array(table.column("item_id").to_pylist(), object), w.hashes, owners, w.first[1:][owners], np.minimum(window, np.diff(w.first))[owners])


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of all ranges, and the range of each."""
    size = high - low
    which = np.repeat(np.arange(len(low)), size)
    return np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + low[which], which


def find_matches(w: Words, items: Items) -> tuple[np.ndarray, list[tuple], np.ndarray]:
    """Covered words, sorted item names per text, and the longest match per text.

    Items that share a passage have equal suffix ranges there.  Each range is
    followed once, and texts with the same ranges share one list of names.
    """
    texts = len(w.first) - 1
    covered = np.zeros(len(w.hashes) + 1, np.int64)
    longest = np.zeros(texts, np.int64)
    if not len(w.hashes) or not len(items.hashes):
        return covered[:-1] > 0, [()] * texts, longest
    array = SuffixArray.build(w, int(np.bincount(items.owners).max()))
    text_ends = w.first[1:] + np.arange(texts)  # where the sequence with end marks has each text's mark
    classes: dict[bytes, int] = {}  # sets of items with a common window
    members: list[np.ndarray] = []
    held: list[np.ndarray] = []  # (text, class) pairs
    for depth, suffix, low, high in array.search(array.encode(items.hashes), items.ends):
        window = items.window[suffix]
        far = window <= depth
        if not far.any():
            continue
        order = np.lexsort((items.owners[suffix[far]], high[far], low[far]))
        low, high, owner, exact = low[far][order], high[far][order], items.owners[suffix[far]][order], (window[far] == depth)[order]
        first = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        places, which = _ranges(low[first], high[first])
        at = array.suffixes[places]
        text = np.searchsorted(text_ends, at)
        longest[text] = np.maximum(longest[text], depth)
        number = np.full(len(first), -1)
        for row, (a, b) in enumerate(zip(first, np.append(first[1:], len(low)))):
            owners = np.unique(owner[a:b][exact[a:b]])
            if len(owners):
                number[row] = classes.setdefault(owners.tobytes(), len(classes))
                if number[row] == len(members):
                    members.append(owners)
        ends_here = number[which] >= 0
        start, text = at[ends_here] - text[ends_here], text[ends_here]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + depth, -1)
        held.append(np.unique(np.stack([text, number[which][ends_here]], 1), axis=0))
    return np.cumsum(covered)[:-1] > 0, _names(held, members, items.names, texts), longest


def _names(held: list[np.ndarray], members: list[np.ndarray], names: np.ndarray, texts: int) -> list[tuple]:
    """Sorted names of the items in each text's classes."""
    out: list[tuple] = [()] * texts
    if not held:
        return out
    pairs = np.unique(np.concatenate(held), axis=0)
    known: dict[bytes, tuple] = {}
    first = np.flatnonzero(np.append(True, pairs[1:, 0] != pairs[:-1, 0])) if len(pairs) else []
    for a, b in zip(first, np.append(first[1:], len(pairs))):
        key = pairs[a:b, 1].tobytes()
        if key not in known:
            known[key] = tuple(sorted({names[i] for i in np.unique(np.concatenate([members[c] for c in pairs[a:b, 1]])).tolist()}))
        out[pairs[a, 0]] = known[key]
    return out


_SPANS = "array<struct<start:bigint,stop:bigint>>"
_FOUND = f"n_words bigint, spans {_SPANS}, item_ids array<string>, longest_match bigint"


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Items]:
    """The benchmark's distinct items, in blocks of about BLOCK_CHARS characters."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for block in range(blocks):
        yield Items.of(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow(), window)


def mark_matches(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """The rows with what the items match in their texts added to what was found before.

    Texts are matched in slices small enough that a worker needs little memory
    besides the batch it holds.
    """
    for batch in slices(batches, most=SLICE_BYTES):
        w = words(batch.column("text"), ALPHANUMERIC, lower=True)
        covered, names, longest = find_matches(w, items)
        before = batch.column("spans").to_pylist()
        for text in (i for i, spans in enumerate(before) if spans):
            for span in before[text]:
                covered[w.first[text] + span["start"] : w.first[text] + span["stop"]] = True
        spans = _runs(covered, w.first)
        items_before = batch.column("item_ids").to_pylist()
        columns = {
            "n_words": pa.array(np.diff(w.first), pa.int64()),
            "spans": pa.array(spans, batch.schema.field("spans").type),
            "item_ids": pa.array([sorted({*old, *new}) if old else new for old, new in zip(items_before, names)], batch.schema.field("item_ids").type),
            "longest_match": pa.array(np.maximum(longest, batch.column("longest_match").to_numpy()), pa.int64()),
        }
        yield pa.RecordBatch.from_arrays([columns.get(f.name, batch.column(f.name)) for f in batch.schema], schema=batch.schema)


def find_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Per document row: text, n_words, spans of words that benchmark windows cover, item_ids, longest_match.

    `keep` names the columns of `documents` to return beside these (doc_id by
    default); they come back as one struct column `row`.  The benchmark is
    broadcast in blocks of bounded size, and documents pass one block after
    the other without a shuffle.
    """
    spark = documents.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in (keep or ["doc_id"])])
    found = documents.select(row.alias("row"), F.col("text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"), F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("item_ids"), F.lit(0).cast("bigint").alias("longest_match"))
    schema = found.schema
    for items in _blocks(benchmark, window):
        shared = spark.sparkContext.broadcast(items)
        found = found.mapInArrow(lambda batches, shared=shared: mark_matches(batches, shared.value), schema)
    return found


def _runs(covered: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """Covered words of each text as half-open runs of word numbers."""
    out: list[list[dict]] = [[] for _ in range(len(first) - 1)]
    padded = np.concatenate([[False], covered, [False]])
    change = padded[1:] != padded[:-1]
    inner = first[1:-1]
    split = inner[(inner > 0) & (inner < len(covered))]
    split = np.unique(split[covered[split - 1] & covered[split]])
    starts = np.union1d(np.flatnonzero(change & ~padded[:-1]), split)
    stops = np.union1d(np.flatnonzero(change & padded[:-1]), split)
    text = np.searchsorted(first, starts, "right") - 1
    for t, a, b in zip(text.tolist(), (starts - first[text]).tolist(), (stops - first[text]).tolist()):
        out[t].append({"start": a, "stop": b})
    return out


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    others = [c for c in documents.columns if c != "text"]
    found = find_overlaps(documents, benchmark, window, others or ["text"])
    return found.where(F.size("spans") == 0).select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: words, covered words, matching items and their digest."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s.stop - s.start)
    return find_overlaps(documents, benchmark, window).select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "longest_match",
        "item_ids",
    )
