"""Languages of documents as mixtures, by expectation-maximisation over byte n-grams.

Every learned language is a distribution over hashed n-grams, counted over all
labelled documents.  A text is a mixture of them: expectation-maximisation
estimates the proportions.  Starting from the likeliest language, the one that
adds most to the likelihood joins the set, for as long as it adds more than a
penalty.

Documents whose crc32(doc_id) modulo 4 is 2 are held out of learning.  A text
that is null or has no letter gets `und` with score 0, as does every text when
no document has a language.  A row without a doc_id is scored, not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wattflow.llm.tokens import slices, string_bytes

GRAM = 3
BUCKETS = 1 << 16
#: Steps for the share of one more language beside the set, and for all shares of the larger set.
TRYING_STEPS, STEPS = 4, 8
FIRST_SHARE = 0.1
#: Log-likelihood that another language has to add, in units of log(n-grams).
PENALTY = 4.0
SMOOTHING = 0.1
UNKNOWN = "und"

_LETTERS = np.full(256, 0x20, np.uint8)
for _b in [*range(0x61, 0x7B), *range(0x80, 0x100)]:
    _LETTERS[_b] = _b
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text, how often each occurs, and where each text's begin."""
    raw, offsets = string_bytes(column)
    letters = _LETTERS[raw].astype(np.uint32)
    count = max(0, len(letters) - GRAM + 1)
    key = np.zeros(count, np.uint32)
    for at in range(GRAM):
        key = key * np.uint32(257) + letters[at : at + count]
    bucket = (key * np.uint32(2654435761)) >> np.uint32(16)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = (owner[:count] == owner[GRAM - 1 :]) & ((letters[:count] != 0x20) | (letters[1 : count + 1] != 0x20)) if count else np.zeros(0, bool)
    packed = np.sort((owner[:count][inside].astype(np.uint64) << np.uint64(16)) | bucket[inside].astype(np.uint64))
    first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])) if len(packed) else np.zeros(0, int)
    times = np.diff(np.append(first, len(packed)))
    distinct = packed[first]
    return (distinct & np.uint64(BUCKETS - 1)).astype(np.int64), times, np.searchsorted(distinct >> np.uint64(16), np.arange(len(offsets)))


def _fit(chance: np.ndarray, times: np.ndarray, first: np.ndarray, start: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of each text's languages and its log-likelihood, from `start`."""
    size = np.diff(np.append(first, len(times)))
    total = np.add.reduceat(times, first)[:, None].astype(np.float32)
    shares = start
    for step in range(steps + 1):
        mixed = chance * np.repeat(shares, size, axis=0)
        whole = mixed.sum(axis=1)
        if step == steps:
            return shares, np.add.reduceat(times * np.log(whole), first)
        shares = np.add.reduceat(mixed * (times / whole)[:, None], first, axis=0) / total


def mixtures(chance: np.ndarray, times: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Proportions of the chosen language set of each (non-empty) text."""
    texts, languages = len(first), chance.shape[1]
    penalty = PENALTY * np.log(np.add.reduceat(times, first) + 1)
    alone = np.stack([np.add.reduceat(times * np.log(chance[:, i]), first) for i in range(languages)], axis=1)
    shares = np.zeros((texts, languages), np.float32)
    shares[np.arange(texts), alone.argmax(axis=1)] = 1
    value = alone.max(axis=1)
    rising = np.arange(texts)
    while len(rising) and (shares[rising] == 0).any():
        size, now = np.diff(np.append(first, len(times))), shares[rising]
        mixed = (chance * np.repeat(now, size, axis=0)).sum(axis=1)
        start = np.tile(np.float32([1 - FIRST_SHARE, FIRST_SHARE]), (len(rising), 1))
        tried = [_fit(np.stack([mixed, chance[:, i]], axis=1), times, first, start, TRYING_STEPS) for i in range(languages)]
        added, row = np.where(now > 0, -np.inf, np.stack([t[1] for t in tried], axis=1)).argmax(axis=1), np.arange(len(rising))
        share = np.stack([t[0][:, 1] for t in tried], axis=1)[row, added]
        larger = now * (1 - share)[:, None]
        larger[row, added] = share
        fitted, reached = _fit(chance, times, first, larger, STEPS)
        better = reached - penalty[rising] > value[rising]
        shares[rising[better]], value[rising[better]] = fitted[better], reached[better]
        mine = np.repeat(better, size)
        chance, times, rising = chance[mine], times[mine], rising[better]
        first = np.cumsum(size[better]) - size[better]
    return shares


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages by name, and the chance of every n-gram bucket in each.

    The model has BUCKETS numbers per language, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            found, times, first = grams(batch.column("text"))
            names = np.array(batch.column("lang").to_pylist(), object)
            each = np.repeat(names, np.diff(first))
            for name in set(names.tolist()):
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                totals[name] += np.bincount(found[each == name], times[each == name], BUCKETS).astype(np.int64)
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "gram": pa.array(at, pa.int32()), "times": pa.array(counts[at], pa.int64())})

    labelled = documents.where("lang is not null and doc_id is not null and text is not null").where(~held_out(F.col("doc_id")))
    counted = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).mapInArrow(count, "lang string, gram int, times long")
    table = counted.groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow()
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((BUCKETS, len(names)), SMOOTHING)
    which = np.searchsorted(names, table.column("lang").to_pylist()) if names else np.zeros(0, int)
    counts[table.column("gram").to_numpy(), which] += table.column("times").to_numpy()
    return names, (counts / counts.sum(axis=0)).astype(np.float32)


def identify_languages(documents: DataFrame) -> DataFrame:
    """Each document as its `text` and a struct `row` of its other columns, with lang_pred, score (that language's share) and all `shares`."""
    names, model = learn_languages(documents)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 20):
            found, times, first = grams(batch.column("text"))
            lettered = np.array([any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()], bool)
            shares = np.zeros((len(batch), len(names)), np.float32)
            full = np.flatnonzero(np.diff(first))
            if len(full) and names:
                shares[full] = mixtures(shared.value[found], times, first[full])
            short = lettered & (shares.sum(axis=1) == 0)
            if names:
                shares[short] = 1 / len(names)
            shares[~lettered] = 0
            top = shares.argmax(axis=1) if names else np.zeros(len(batch), int)
            known = lettered & bool(names)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("text"),
                    pa.array([names[t] if k else UNKNOWN for t, k in zip(top, known)], pa.string()),
                    pa.array(np.minimum(1, shares.max(axis=1, initial=0)).astype(float)),
                    pa.array([[(names[i], float(s[i])) for i in np.flatnonzero(s > 0)] for s in shares], pa.map_(pa.string(), pa.float64())),
                ],
                names=["row", "text", "lang_pred", "score", "shares"],
            )

    schema = rows.select("row", "text", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map().cast("map<string,double>").alias("shares")).schema
    return rows.mapInArrow(label, schema)


def language_report(documents: DataFrame) -> DataFrame:
    """One row per document: whether it was held out, its main language and that language's share."""
    found = identify_languages(documents.select("doc_id", "text", "lang"))
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "shares")


def drop_unknown_languages(documents: DataFrame) -> DataFrame:
    """The documents in which a language was found, with all their columns."""
    return identify_languages(documents).where(F.col("lang_pred") != UNKNOWN).select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
