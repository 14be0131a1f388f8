"""Near-duplicate documents: SetSketch registers, banded, estimated, then verified.

A document's set holds its distinct shingles of `shingle` words.  Documents
whose sets have a Jaccard similarity of at least `percent` / 100 are linked,
and linked documents form groups named by their smallest doc_id.

Each of the sketch's registers keeps the smallest exponential hash value over
the set, truncated to a power of BASE; two sketches merge by maximum.  Bands of
registers bring candidates together, the joint likelihood of two sketches
discards hopeless pairs, and the full sets decide.

Documents with equal sets collapse to one representative first.  In each bucket
the members are compared with one hub after another, for as long as that joins
groups; only members of different groups are then compared with each other, so
a large group never yields all its pairs.

Null, empty and blank texts have no shingles and are linked with nothing.  Every
row is a document of its own, also if it repeats a doc_id or has none; of each
group exactly one row is kept, the first by doc_id.  A row without a doc_id is
compared like any other and never names a group that has an id.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wattflow.llm.graph import connected_components
from wattflow.llm.tokens import BETWEEN_SPACES, mix, slices, window_hashes, words
from wattflow.sources.storage import PassingTable, write_table

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
#: Bucket members meet one hub per turn, as long as a turn joins one in so many of the groups that are left.
LEAST_JOINED = 50
NEAREST_HUBS = 4
BASE = 1.05
RATE = 20.0
#: A pair stays a candidate unless this similarity is less likely than the best one by so much (about five standard deviations).
LOG_LIKELIHOOD_MARGIN = 12.5
#: Of 64 one-bit registers, two sets of similarity 0.8 differ in more than so many with a chance below 1e-6.
MOST_DIFFERENT_BITS = 20
#: The same for one bit of every register.
MOST_DIFFERENT_OF_ALL = 48
PARITY = ["bits", "bits_1", "bits_2", "bits_3"]
#: Words of 64 bits that tell two sets' shingles apart.
CONTENT = [f"content_{i}" for i in range(16)]

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin."""
    w = words(column, BETWEEN_SPACES, lower=True)
    size = np.diff(w.first)
    starts = w.window_starts(shingle)
    hashes = window_hashes(w.hashes, starts, shingle)
    owners = np.searchsorted(w.first, starts, "right") - 1
    short = np.flatnonzero((size > 0) & (size < shingle))
    if len(short):
        whole = window_hashes(w.hashes, w.first[short], size[short])
        hashes, owners = np.concatenate([hashes, whole]), np.concatenate([owners, short])
    # 48 bits of hash under the text's number: one sort finds each text's distinct shingles.
    packed = np.unique((owners.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    owner = (packed >> np.uint64(48)).astype(np.int64)
    return packed & np.uint64((1 << 48) - 1), np.searchsorted(owner, np.arange(len(size) + 1))


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Registers of each non-empty set, one row per set."""
    values = mix(hashes.copy())
    starts = first[:-1]
    least = np.empty((len(starts), REGISTERS), np.uint64)
    for register, multiplier in enumerate(_MULTIPLIERS):
        least[:, register] = np.minimum.reduceat(values * multiplier, starts)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-52)) / RATE
    return np.maximum(0, np.floor(1 - np.log(exponential) / np.log(BASE))).astype(np.int16)


def content_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit of its text's row: two rows differ in at most as many bits as their sets in shingles."""
    bits = np.zeros((len(first) - 1, len(CONTENT)), np.uint64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = hashes % np.uint64(64 * len(CONTENT))
    np.bitwise_xor.at(bits, (owner, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bits


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """For each pair of sketches (rows of a and b), whether a similarity of at least `similarity` is likely enough."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 51) * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(u - v * j), chance(v - u * j)
    tiny = 1e-12
    likelihood = above * np.log(more + tiny) + below * np.log(less + tiny) + (a.shape[1] - above - below) * np.log(np.maximum(1 - more - less, tiny))
    near = np.where(j >= similarity - 0.02, likelihood, -np.inf).max(axis=1)
    return near >= likelihood.max(axis=1) - LOG_LIKELIHOOD_MARGIN


def _numbered(documents: DataFrame) -> DataFrame:
    """(node, document) for each row: all its columns, and a key of its own that sorts by doc_id, missing ones last.

    The table is written, so that every later reader sees the same keys.
    """
    node = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("number"))
    return write_table(documents.select(node.alias("node"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")), documents.sparkSession, "numbered-documents")


def _signatures(numbered: DataFrame, shingle: int) -> DataFrame:
    """Per document: set size, 128-bit digest of the set, one-bit registers, content bits and the band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 20):
            hashes, first = shingle_sets(batch.column("text"), shingle)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            digests = np.zeros((2, len(sizes)), np.uint64)
            bits = np.zeros((len(PARITY), len(sizes)), np.uint64)
            keys = np.zeros((len(sizes), BANDS), np.uint64)
            if len(full):
                starts = first[full]
                for row, base in enumerate((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)):
                    digests[row, full] = window_hashes(hashes, starts, sizes[full], base)
                registers = sketch(hashes, np.append(starts, len(hashes)))
                for part in range(len(PARITY)):
                    parity = registers[:, part * 64 : part * 64 + 64].astype(np.uint64) & np.uint64(1)
                    bits[part, full] = (parity << np.arange(parity.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                bands = registers.reshape(len(full), BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS)).copy()
                for row in range(ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
                keys[full] = key
            content = content_bits(hashes, first).T.copy()
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sizes, pa.int64()), *(pa.array(d.view(np.int64)) for d in digests), *(pa.array(b.view(np.int64)) for b in (*bits, *content)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[full].ravel().view(np.int64)))],
                names=["node", "n_shingles", "digest_a", "digest_b", *PARITY, *CONTENT, "keys"],
            )

    kind = numbered.schema["node"].dataType.simpleString()
    return numbered.select("node", F.col("document.text").cast("string").alias("text")).mapInArrow(sign, f"node {kind}, n_shingles long, digest_a long, digest_b long, {', '.join(f'{b} long' for b in PARITY + CONTENT)}, keys array<long>")


def _sets(numbered: DataFrame, shingle: int) -> DataFrame:
    """Full sets and sketches of some documents."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 20):
            hashes, first = shingle_sets(batch.column("text"), shingle)
            registers = sketch(hashes, first) if len(hashes) else np.zeros((len(batch), 0), np.int16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64))), pa.array([r.tobytes() for r in registers], pa.binary()), pa.array(np.diff(first), pa.int64())],
                names=["node", "hashes", "registers", "size"],
            )

    kind = numbered.schema["node"].dataType.simpleString()
    return numbered.select("node", F.col("document.text").cast("string").alias("text")).mapInArrow(full, f"node {kind}, hashes array<long>, registers binary, size long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches allow the similarity and whose full sets have it."""

    def beside(frame: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            frame = frame.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return frame

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()), np.int16).reshape(-1, REGISTERS) for s in "ab")
            close = plausible(a, b, *(batch.column(f"size_{s}").to_numpy() for s in "ab"), percent / 100)
            yield batch.select(["a", "b"]).filter(pa.array(close))

    likely = beside(pairs.select("a", "b"), "registers", "size").mapInArrow(estimate, pairs.schema)
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return beside(likely, "hashes", "size").where(common * 100 >= (F.col("size_a") + F.col("size_b") - common) * percent).select("a", "b")


def _comparable(a: str, b: str, percent: int) -> Column:
    """Sizes and one-bit registers that leave a similarity of `percent` possible."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sizes = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    return sizes & (F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits"))) <= MOST_DIFFERENT_BITS)


def _nearest_hubs(buckets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member with the most similar hubs, of other groups, among its buckets; every turn draws other hubs."""
    hubs = buckets.groupBy("key").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "member.node").alias("draw"), "member", "component")).alias("hub"))
    distance = F.bit_count(F.col("member.bits").bitwiseXOR(F.col("hub.bits")))
    return (
        buckets.join(hubs.select("key", F.col("hub.member").alias("hub"), F.col("hub.component").alias("hub_component")), "key")
        .where((F.col("component") != F.col("hub_component")) & _comparable("member", "hub", percent))
        .groupBy(F.col("member.node").alias("a"))
        .agg(F.collect_set(F.struct(distance.alias("d"), F.col("hub.node").alias("b"))).alias("hubs"))
        .select("a", F.explode(F.slice(F.array_sort("hubs"), 1, NEAREST_HUBS)).alias("h"))
        .select("a", "h.b")
    )


def _still_open(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets whose members belong to different groups, given what the groups have become."""
    placed = buckets.join(groups.select("node", F.col("component").alias("now")), F.col("component") == F.col("node"), "left").select("key", "member", F.coalesce("now", "component").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    return placed.join(mixed, "key")


def _across_groups(buckets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of bucket members in different groups that may be similar, each from the first bucket they share.

    At least one of them is outside the bucket's largest group, so that one is
    compared with the bucket, not every member with every other.
    """
    sizes = buckets.groupBy("key", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    keyed = buckets.join(classes.select(F.col("node").alias("n"), "keys", F.struct(*PARITY, *CONTENT).alias("all_bits")), F.col("member.node") == F.col("n")).join(largest, "key")
    left, right = (keyed.select("key", F.col("member").alias(m), (F.col("component") == F.col("largest")).alias(f"main_{m}"), *[F.col(c).alias(f"{c}_{m}") for c in ("component", "keys", "all_bits")]) for m in ("x", "y"))
    different, apart = (sum(F.bit_count(F.col(f"all_bits_x.{b}").bitwiseXOR(F.col(f"all_bits_y.{b}"))) for b in part) for part in (PARITY, CONTENT))
    # Sets of this similarity differ in no more shingles than that, so no link is lost here.
    overlapping = apart * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)
    once = F.col("main_y") | (F.col("x.node") < F.col("y.node"))
    first_shared = F.array_min(F.array_intersect("keys_x", "keys_y")) == F.col("key")
    near = once & (F.col("component_x") != F.col("component_y")) & _comparable("x", "y", percent) & (different <= MOST_DIFFERENT_OF_ALL) & overlapping & first_shared
    return left.where("not main_x").join(right, "key").where(near).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _grouped(numbered: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(node, n_shingles, component) for each row; the component is the smallest node of its group."""
    spark = numbered.sparkSession
    signed = write_table(_signatures(numbered, shingle), spark, "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest_a", "digest_b").agg(F.min("node").alias("node"), F.first("n_shingles").alias("n_shingles"), *[F.first(b).alias(b) for b in PARITY + CONTENT], F.first("keys").alias("keys"))
    member = F.struct("node", "n_shingles", "bits").alias("member")
    rows = classes.select(F.explode("keys").alias("key"), member)
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    turns = PassingTable(spark, "open-buckets")
    buckets = turns.write(rows.join(shared, "key"))
    candidates = buckets.select(F.col("member.node.number").alias("candidate")).distinct()
    sets = write_table(_sets(numbered.join(candidates, F.col("node.number") == F.col("candidate"), "left_semi"), shingle), spark, "shingle-sets")

    found, near = None, PassingTable(spark, "near-links")
    open_ = buckets.withColumn("component", F.col("member.node"))
    for turn in count():
        links = near.write(_verified(_nearest_hubs(open_, turn, percent), sets, percent))
        joined, waiting = links.count(), open_.agg(F.count_distinct("component")).first()[0]
        if joined:
            found = connected_components(links if found is None else links.union(found.select("node", "component")))
            open_ = turns.write(_still_open(open_, found))
        if joined * LEAST_JOINED <= waiting:
            break
    rest = _verified(_across_groups(open_, classes, percent), sets, percent)
    found = connected_components(rest if found is None else rest.union(found.select("node", "component")))

    groups = classes.select("digest_a", "digest_b", "node").join(found, "node", "left").select("digest_a", "digest_b", F.coalesce("component", "node").alias("component"))
    joined = signed.drop("keys", *PARITY, *CONTENT).join(groups, ["digest_a", "digest_b"], "left")
    return joined.select("node", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("node")).otherwise(F.col("component")).alias("component"))


def group_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document row: doc_id, n_shingles, component_id, kept."""
    grouped = _grouped(_numbered(documents.select("doc_id", "text")), shingle, percent)
    return grouped.select("node.doc_id", "n_shingles", F.col("component.doc_id").alias("component_id"), (F.col("node.number") == F.col("component.number")).alias("kept"))


def remove_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, without those that another of their group stands for."""
    numbered = _numbered(documents)
    dropped = _grouped(numbered, shingle, percent).where("node.number <> component.number").select(F.col("node.number").alias("dropped"))
    return numbered.join(dropped, F.col("node.number") == F.col("dropped"), "left_anti").select("document.*")
