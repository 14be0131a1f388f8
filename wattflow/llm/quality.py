"""Document quality by co-training two views.

One classifier sees the text's characters and word shapes, the other only what
is known about the page: source, language and length.  Over several rounds each
hands its most confident judgements on unlabelled documents to the other as
pseudo-labels.  Both are then calibrated on labels kept apart, combined, and
applied to every document.

Fitting uses a bounded sample of about `LABELLED` labelled and `UNLABELLED` other
documents; features and scores cover all.  With fewer than four labels of either
class every score is 0.5.  Null texts and metadata have features of their own.  Rows that
repeat a doc_id are scored alike if they are alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattflow.llm.tokens import slices, string_bytes, words
from wattflow.sources.storage import write_table

LABELLED = 20_000
UNLABELLED = 20_000
ROUNDS = 5
PER_ROUND = 0.05
CONFIDENT = 0.9
SOURCES, LANGUAGES, LENGTHS = 64, 16, 24


def text_view(column: pa.Array) -> np.ndarray:
    """Shares of each ASCII character and a few word statistics."""
    raw, offsets = string_bytes(column)
    w = words(column)
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    counts = np.bincount(owner * 129 + np.minimum(raw, 128), minlength=texts * 129).reshape(texts, 129)
    size = np.maximum(1, counts.sum(axis=1, keepdims=True))
    length, total = w.ends - w.starts, np.maximum(1, np.diff(w.first))
    by_text = w.owners()
    mean = np.bincount(by_text, length, texts) / total
    spread = np.sqrt(np.maximum(0, np.bincount(by_text, length.astype(float) ** 2, texts) / total - mean**2))
    packed = np.unique((by_text.astype(np.uint64) << np.uint64(44)) | (w.hashes >> np.uint64(20)))
    distinct = np.bincount((packed >> np.uint64(44)).astype(np.int64), minlength=texts) / np.sqrt(total)
    return np.column_stack([np.sqrt(counts / size), mean / 10, spread / 10, np.log1p(distinct) / 5]).astype(np.float32)


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """One-hot source, language and length class."""
    out = np.zeros((len(batch), SOURCES + LANGUAGES + LENGTHS), np.float32)
    for name, classes, at in (("source", SOURCES, 0), ("lang", LANGUAGES, SOURCES)):
        known = {v: zlib.crc32(str(v).encode()) % classes for v in set(batch.column(name).to_pylist())}
        out[np.arange(len(batch)), [at + known[v] for v in batch.column(name).to_pylist()]] = 1
    length = np.log2(np.diff(string_bytes(batch.column("text"))[1]) + 1).astype(int)
    out[np.arange(len(batch)), SOURCES + LANGUAGES + np.minimum(length, LENGTHS - 1)] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last one is the intercept) by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def log_odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def co_train(views: list[np.ndarray], y: np.ndarray, others: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each view's classifier, and of their calibrated combination.

    Every fourth labelled row of each class is kept for calibration.
    """
    apart = np.zeros(len(y), bool)
    for label in (0, 1):
        apart[np.flatnonzero(y == label)[3::4]] = True
    training = [(v[~apart], y[~apart]) for v in views]
    free = np.ones(len(others[0]), bool)
    most = max(1, int(len(free) * PER_ROUND))
    threshold = np.log(CONFIDENT / (1 - CONFIDENT))
    for _ in range(ROUNDS):
        weights = [fit_logistic(*t) for t in training]
        for teacher, pupil in ((0, 1), (1, 0)):
            at = np.flatnonzero(free)
            odds = log_odds(others[teacher][at], weights[teacher])
            chosen = np.argsort(-np.abs(odds), kind="stable")[:most]
            chosen = chosen[np.abs(odds[chosen]) >= threshold]
            x, labels = training[pupil]
            training[pupil] = np.concatenate([x, others[pupil][at[chosen]]]), np.concatenate([labels, odds[chosen] > 0])
            free[at[chosen]] = False
    weights = [fit_logistic(*t) for t in training]
    return weights, fit_logistic(np.column_stack([log_odds(v[apart], w) for v, w in zip(views, weights)]), y[apart])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, quality (0 to 1), each view's own log-odds, and keep (quality of 0.5 or more)."""
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            views = [pa.array([r.tobytes() for r in v.astype(np.float16)], pa.binary()) for v in (text_view(batch.column("text")), page_view(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *views], names=["doc_id", "text_view", "page_view"])

    columns = ["doc_id", *[F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")]]
    features = write_table(documents.select(*columns).mapInArrow(describe, f"doc_id {kind}, text_view binary, page_view binary"), spark, "document-views")

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = lambda most, rows: int(min(1.0, most / max(1, rows)) * (1 << 20))
    sampled = known.where(draw < share(LABELLED, known.count()))
    unpack = lambda table, c: np.frombuffer(b"".join(table.column(c).to_pylist()), np.float16).astype(np.float32).reshape(len(table), -1)
    fitted = features.join(sampled, "doc_id").orderBy("doc_id").toArrow()
    y = np.array(fitted.column("quality").to_pylist(), float)
    if min((y == 0).sum(), (y == 1).sum()) < 4:
        nothing = F.lit(0.0)
        return documents.select("doc_id", F.lit(0.5).alias("quality"), nothing.alias("text_odds"), nothing.alias("page_odds"), F.lit(True).alias("keep"))
    pool = features.where(draw < share(UNLABELLED, features.count())).join(known, "doc_id", "left_anti").orderBy("doc_id").toArrow()
    views = ("text_view", "page_view")
    others = [unpack(pool, v) if len(pool) else unpack(fitted, v)[:0] for v in views]
    weights, combination = co_train([unpack(fitted, v) for v in views], y, others)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                odds = np.column_stack([log_odds(unpack(batch, v), w) for v, w in zip(views, weights)]).astype(float)
                quality = 1 / (1 + np.exp(-log_odds(odds, combination)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality), pa.array(odds[:, 0]), pa.array(odds[:, 1]), pa.array(quality >= 0.5)], names=["doc_id", "quality", "text_odds", "page_odds", "keep"])

    return features.mapInArrow(score, f"doc_id {kind}, quality double, text_odds double, page_odds double, keep boolean")
