"""Mixing sources: targets, closeness, blank sources."""

import random

from wattflow.llm import mixture


def test_taken_words_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([1, 3, 20, 100, 3000 if i % 50 == 0 else 50]), rng.choice("aaab") if i % 9 else None) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("repetition", mixture.F.lit("clash"))
    got = mixture.mixing_report(frame).collect()
    total = sum(r.size for r in got)
    taken, target = {}, {}
    for r in got:
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
        target[r.source_size] = r.target
        assert r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 2 for s in taken)
    texts = {doc_id: text for doc_id, text, _ in rows}
    mixed = mixture.mix_sources(frame).collect()
    assert all(r.text == texts[r.doc_id] for r in mixed)
    assert sum(len(r.text.split()) for r in mixed) == sum(taken.values())


def test_a_source_of_blank_texts_gives_nothing(spark):
    rows = [(1, " ", "blank"), (2, None, "blank"), (3, "a b c", "full"), (4, "d", "full")]
    got = {r.doc_id: (r.size, r.source_size, r.target, r.taken) for r in mixture.mixing_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {1: (0, 0, 0.0, 0), 2: (0, 0, 0.0, 0), 3: (3, 4, 4.0, 3), 4: (1, 4, 4.0, 1)}
