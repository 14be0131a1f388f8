"""The whole pipeline on a small made-up corpus: what goes, what stays, and that kept texts stay whole."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    english = "the house garden water with this that from have were they been which their would there could other about people".split()
    french = "la maison jardin avec les eaux dans pour cette sont nous vous leur tout plus comme mais fait bien entre".split()
    prose = lambda words, size: " ".join(rng.choice(words) + rng.choice(["", "", str(rng.randint(0, 999))]) for _ in range(size))
    texts = {i: prose(french if i % 4 == 0 else english, 60) for i in range(60)}
    passage = prose(english, 30)
    shared = "this line stands in a great many documents"
    texts[100] = texts[1]  # a copy
    texts[101] = prose(english, 40) + " " + passage  # holds a benchmark item
    texts[102], texts[103], texts[104] = "12 34 !?", None, ""
    for i in (110, 111, 112):
        texts[i] = prose(english, 60) + "\n" + shared
    rows = [(i, text, None if i % 5 == 0 else "fr" if i % 4 == 0 and i < 60 else "en", "abc"[i % 3], len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in mixed}
    assert not kept & {100, 101, 102, 103, 104}
    assert kept <= set(texts) and len(kept) > 40
    for r in mixed:
        assert r.text == (texts[r.doc_id].replace("\n" + shared, "") if r.doc_id in (110, 111) else texts[r.doc_id])
        assert r.n_chars == len(r.text) and 1 <= r.repetition <= 3
