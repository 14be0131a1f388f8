"""Shared passages and their holders against a scan of all windows (made-up words)."""

import random
from collections import defaultdict

import pytest

from wattflow.llm import passages, recurring


def expected(rows):
    """Shared words of each document, and the sets of documents that have a passage in common."""
    holders = defaultdict(set)
    windows = lambda w: [(i, tuple(w[i : i + passages.PASSAGE])) for i in range(len(w) - passages.PASSAGE + 1)]
    for doc_id, w in rows:
        for _, window in windows(w):
            holders[window].add(doc_id)
    shared = defaultdict(set)
    for doc_id, w in rows:
        for i, window in windows(w):
            if len(holders[window]) > 1:
                shared[doc_id] |= set(range(i, i + passages.PASSAGE))
    return dict(shared), {frozenset(h) for h in holders.values() if len(h) > 1}


def made_up_rows():
    rng = random.Random(3)
    fresh = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    common = [fresh(n) for n in (31, 50, 55, 70, 120)]
    rows = [(1, fresh(3) + common[3] + fresh(4) + common[3] + fresh(5)), (2, common[3] + fresh(9))]
    for doc_id in [*range(0, 1), *range(3, 40), None, None]:
        parts = []
        for _ in range(3):
            part = rng.choice(common)
            cut = rng.randrange(len(part) // 3)
            parts += fresh(rng.randrange(20)) + part[cut if rng.random() < 0.5 else 0 :]
        rows.append((doc_id, parts))
    return rows


@pytest.mark.parametrize("chunk_bytes", [3 << 20, 3000])
def test_every_holder_of_a_passage_is_found(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(recurring, "CHUNK_BYTES", chunk_bytes)
    rows = made_up_rows()
    report = passages.shared_passage_report(spark.createDataFrame([(d, " ".join(w)) for d, w in rows], "doc_id long, text string")).collect()
    shared, sets = expected(rows)
    assert {r.doc_id: {i for s in r.spans for i in range(*s)} for r in report} == {r.doc_id: shared[r.doc_id] for r in report}
    assert {r.doc_id for r in report} == set(shared) and all(r.n_shared == len(shared[r.doc_id]) for r in report)
    classes = defaultdict(set)
    for r in passages.passage_holders(spark.createDataFrame(report)).collect():
        classes[r.class_id].add(r.doc_id)
    assert {frozenset(c) for c in classes.values()} == sets and len(classes) == len(sets)
