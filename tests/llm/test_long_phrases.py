"""Repeated passages longer than one automaton pattern, with parts first seen in different documents (made-up words)."""

import hashlib

from wattflow.llm import phrases

WORDS = [f"w{i}" for i in range(300)]


def expected(texts):
    first, out = {}, {}
    windows = lambda w: [(i, tuple(w[i : i + phrases.PHRASE])) for i in range(len(w) - phrases.PHRASE + 1)]
    for doc_id, w in sorted(texts.items()):
        gone = {at for i, window in windows(w) if first.get(window, doc_id) < doc_id for at in range(i, i + phrases.PHRASE)}
        for _, window in windows(w):
            first.setdefault(window, doc_id)
        out[doc_id] = (len(w), len(gone), hashlib.sha256(" ".join(x for i, x in enumerate(w) if i not in gone).encode()).hexdigest())
    return out


def test_passages_with_parts_from_several_documents(spark):
    texts = {1: WORDS[:40], 2: WORDS[30:200], 3: WORDS, 4: ["x", *WORDS[20:150], "y", *WORDS[190:215]], 5: WORDS[5:17], 6: WORDS * 2}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in phrases.repeated_phrase_report(docs).collect()} == expected(texts)
