"""Corpus operators on small made-up rows: nulls, blank texts, repeated rows, clashing columns, empty tables."""

import hashlib

from wattflow.llm import fingerprints, language, lines, mixture, passages, phrases, quality, sanitise

SCHEMA = "doc_id long, text string, lang string, source string, row int, kept string, size string"
LONG = " ".join(f"w{i}" for i in range(70))


def frame(spark, rows):
    return spark.createDataFrame([(d, t, lang, src, 1, "k", "s") for d, t, lang, src in rows], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines_stay_only_in_the_last_of_three_documents(spark):
    line = "A line that is long enough"
    docs = frame(spark, [(1, f"{line}\na", None, None), (2, f" {line.upper()}\t\nb\n{line}", None, None), (3, f"c\n{line}", None, None), (4, None, None, None), (5, "", None, None)])
    got = {r.doc_id: tuple(r)[1:] for r in lines.repeated_line_report(docs).collect()}
    assert got == {1: (2, 1, sha("a")), 2: (3, 2, sha("b")), 3: (2, 0, sha(f"c\n{line}")), 4: (1, 0, sha("")), 5: (1, 0, sha(""))}
    left = lines.drop_repeated_lines(docs)
    assert left.schema == docs.schema
    assert {r.doc_id: r.text for r in left.collect()}[4] is None


def test_phrases_go_from_all_but_the_first_document(spark):
    docs = frame(spark, [(5, f"x {LONG} y", None, None), (2, LONG, None, None), (9, " ".join(LONG.split()[:12]), None, None), (7, None, None, None), (5, f"x {LONG} y", None, None)])
    got = {r.doc_id: tuple(r)[1:] for r in phrases.repeated_phrase_report(docs).collect()}
    assert got == {5: (72, 70, sha("x y")), 2: (70, 0, sha(LONG)), 9: (12, 0, sha(" ".join(LONG.split()[:12]))), 7: (0, 0, sha(""))}
    assert phrases.repeated_phrase_report(docs.limit(0)).count() == 0


def test_shared_passages_are_located_in_both_documents(spark):
    docs = frame(spark, [(1, f"a b {LONG} c", None, None), (2, f"{LONG} d", None, None), (3, " ".join(LONG.split()[:49]), None, None), (4, None, None, None)])
    report = passages.shared_passage_report(docs)
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in report.collect()} == {1: [(2, 72)], 2: [(0, 70)]}
    holders = passages.passage_holders(report).collect()
    assert len({r.class_id for r in holders}) == 1 and sorted(r.doc_id for r in holders) == [1, 2]


def test_mixture_meets_capped_targets(spark):
    rows = [(i, "w " * size, None, source) for i, (source, size) in enumerate([("a", 30)] * 4 + [("b", 1)] * 5 + [(None, 20)] * 3)] + [(90, None, None, "a")]
    got = mixture.mixing_report(frame(spark, rows)).collect()
    by = {}
    for r in got:
        assert r.taken <= 3 * r.size
        by.setdefault(r.source_size, [r.target, 0])[1] += r.taken
    assert {k: (round(v[0], 6), v[1]) for k, v in by.items()} == {120: (42.5, by[120][1]), 5: (15.0, 15), 60: (127.5, by[60][1])}
    # Documents are taken whole, so the nearest that documents of 30 and 20 words come to their targets:
    assert by[120][1] == 30 and by[60][1] in (120, 130)
    mixed = mixture.mix_sources(frame(spark, rows)).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in got)
    assert mixture.mixing_report(frame(spark, rows).limit(0)).count() == 0


def test_fingerprints_and_search(spark):
    docs = frame(spark, [(20, LONG, None, None), (40, LONG, None, None), (41, None, None, None), (60, "quite another text", None, None)])
    got = {r.doc_id: r for r in fingerprints.fingerprint_report(docs).collect()}
    assert got[20].fingerprint == got[40].fingerprint and got[20].near_next == 1.0 and got[20].n_near == 1
    half = len(LONG) // 2
    assert got[40].edited_sha256 == sha(LONG[: len(LONG) - half]) and got[41].n_chars == 0 and got[41].n_near is None
    values = [0, 1, 7, 15, -1, -(1 << 63), (1 << 40) | (1 << 20) | 1]
    table = spark.createDataFrame([(v,) for v in values], "bits long")
    pairs = {(r.query, r.found) for r in fingerprints.search(table, table).collect()}
    assert pairs == {(a, b) for a in values for b in values if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}


def test_languages_and_texts_without_letters(spark):
    english, french = "the house and the garden with this that", "la maison et le jardin avec les eaux"
    rows = [(i, (english if i % 2 else french) * 3, "en" if i % 2 else "fr", None) for i in range(60)] + [(100, None, "en", None), (101, "12 !? ² ½ Ⅷ", None, None), (102, english, None, None)]
    got = {r.doc_id: r for r in language.language_report(frame(spark, rows)).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "fr") for i in range(60))
    assert (got[100].lang_pred, got[101].lang_pred, got[102].lang_pred, got[100].score) == ("und", "und", "en", 0.0)
    assert {r.lang_pred for r in language.language_report(frame(spark, [(1, "abc", None, None)])).collect()} == {"und"}


def test_personal_data_and_revealing_words(spark):
    # Invented addresses and numbers.
    rows = [(i, f"note {'abcdefgh'[i] * 4} from Zebulon at zeb@mail.example.org {'hgfedcba'[i] * 5}", None, None) for i in range(5)]
    rows += [(10 + i, "a note from the house", None, None) for i in range(40)] + [(90, "call +1 (555) 010-9999, 4111 1111 1111 1111 or 10.0.0.256 10.0.0.1", None, None), (91, None, None, None)]
    docs = frame(spark, rows)
    got = {r.doc_id: r for r in sanitise.personal_data_report(docs).collect()}
    assert (got[90].n_email, got[90].n_ip, got[90].n_card, got[90].n_phone) == (0, 1, 1, 1)
    # Words of a single text reveal its address as surely as the name does.
    assert got[0].spans == "email:26:46,term:5:9,term:15:22,term:47:52" and got[10].spans == "" and got[91].base_sha256 == sha("")
    clean = {r.doc_id: r.text for r in sanitise.sanitise(docs).collect()}
    assert clean[0] == "note  from  at [email] " and clean[10] == "a note from the house" and clean[91] is None


def test_revealing_words_go_from_every_text(spark):
    # Invented names and addresses.
    far = "the plain words of a long report " * 10
    rows = [(1, f"Zebulon {far} zebulon@mail.example.org {far} Zebulon", None, None), (2, f"{far} by zebulon", None, None)]
    rows += [(10 + i, f"{far} number {'abcdefghij'[i // 10] * 3}{'abcdefghij'[i % 10] * 3}", None, None) for i in range(60)] + [(100 + i, f"{far} by copy", None, None) for i in range(9)]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(frame(spark, rows)).collect()}
    assert clean[1] == f" {far} [email] {far} " and clean[2] == f"{far} by "
    assert all(clean[d] == text for d, text, _, _ in rows[2:])


def test_quality_on_held_out_labels(spark):
    rows = [(i, ("good plain words in a row " if i % 2 else "$$$ ### !!! BUY %%% ") * (3 + i % 5), "en", f"s{i % 2}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    got = {r.doc_id: r.keep for r in quality.score_quality(frame(spark, rows + [(900, None, None, None)]), labels).collect()}
    assert len(got) == 201 and all(got[i] == bool(i % 2) for i in range(100, 200))
    assert {r.quality for r in quality.score_quality(frame(spark, rows), labels.limit(0)).collect()} == {0.5}
