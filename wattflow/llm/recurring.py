"""Which hashed items of a corpus recur, asked and answered by chunks of documents.

Documents are dealt into chunks of bounded size.  Each chunk sends its distinct
hashes once, packed by bucket; each bucket sends back to every chunk the hashes
that it shares with others.  However common an item is, a bucket gets it once
per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CHUNK_BYTES = 3 << 20
ASKED = "bucket long, chunk long, hashes binary, owners binary"


def in_chunks(documents: DataFrame) -> tuple[DataFrame, int]:
    """(chunk, row, doc_id, text) for each document, and the number of chunks.

    `row` holds all columns; a missing doc_id counts as the largest.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row")
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc_id")
    return documents.select(F.pmod(F.xxhash64("doc_id", text), F.lit(chunks)).alias("chunk"), row, doc_id, text.alias("text")), chunks


def smallest_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the smallest owner of each, and whether it has several."""
    if not len(hashes):
        return hashes, owners, np.zeros(0, bool)
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    least, most = np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)
    return hashes[first], least, least != most


def ask(chunk: int, chunks: int, hashes: np.ndarray, owners: np.ndarray | None = None) -> pa.Table:
    """A chunk's question: its distinct hashes and, if they matter, their smallest owners, packed by bucket."""
    bucket = (hashes % np.uint64(chunks)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, owners = bucket[order], hashes[order], hashes[:0] if owners is None else owners[order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, int)
    stops = np.append(starts[1:], len(bucket))
    return pa.table(
        {
            "bucket": pa.array(bucket[starts], pa.int64()),
            "chunk": pa.array(np.full(len(starts), chunk), pa.int64()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
            "owners": pa.array([owners[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
        }
    )


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes and owners of a table of packed rows."""
    return tuple(np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("hashes", np.uint64), ("owners", np.int64)))


def answer(asked: DataFrame, together=np.minimum.reduceat) -> DataFrame:
    """For every chunk, the hashes that other chunks have too, with the smallest owner of all.

    `together` (owners, first of each hash) may join the owners in another way.
    """

    def shared(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
        chunk = np.repeat(table.column("chunk").to_numpy(), [len(p) for p in parts])
        hashes = np.concatenate(parts)
        owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
        with_owners = len(owners) > 0
        order = np.argsort(hashes)
        hashes, chunk = hashes[order], chunk[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        several = np.diff(np.append(first, len(hashes)))[group] > 1
        least = together(owners[order], first)[group] if with_owners else np.zeros(0, np.int64)
        at = np.flatnonzero(several)
        at = at[np.argsort(chunk[at], kind="stable")]
        cuts = np.flatnonzero(np.append(True, chunk[at][1:] != chunk[at][:-1])) if len(at) else np.zeros(0, int)
        pieces = [at[a:b] for a, b in zip(cuts, np.append(cuts[1:], len(at)))]
        return pa.table(
            {
                "chunk": pa.array([int(chunk[p[0]]) for p in pieces], pa.int64()),
                "hashes": pa.array([hashes[p].tobytes() for p in pieces], pa.binary()),
                "owners": pa.array([least[p].tobytes() if with_owners else b"" for p in pieces], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(shared, "chunk long, hashes binary, owners binary")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    reach, least = 1, values
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - reach :]) if len(values) >= width else values[:0]
