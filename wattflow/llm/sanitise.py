"""Finding personal data and the terms that give it away.

Patterns find e-mail and IP addresses, card numbers and phone numbers.  The
words of the same texts are then judged by what they reveal: if the corpus shows
that a word mostly occurs in texts with one protected value, its pointwise
mutual information with that value comes close to the value's whole information
content, and the word is removed too, wherever it occurs.  Only distinct texts
count, so that copies of a text prove nothing.

Positions count code points, ends are exclusive.  A null text is empty.  Rows
that repeat a doc_id and text get equal results.  Only built-in functions are
used, so everything stays in Spark's own workers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from wattflow.sources.storage import write_table

#: Share of a value's information content that a word may reveal.
DISCLOSURE = 0.8
#: The possessive quantifiers and look-behinds spare the search from rereading long runs of characters; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}{3,}+"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<start:int,stop:int,value:string>>"


def matches(text: Column, pattern: str, wanted=lambda value: F.lit(True)) -> Column:
    """All wanted matches of a pattern as (start, stop, value), from the pieces between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["piece"])
        stop = begin + F.length(part["value"])
        span = F.struct(begin.alias("start"), stop.alias("stop"), part["value"].alias("value"))
        spans = F.when(wanted(part["value"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.when(part["value"].isNull(), done).otherwise(F.struct(stop.alias("at"), spans.alias("spans")))

    parts = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), 0), lambda piece, value: F.struct(piece.alias("piece"), value.alias("value")))
    return F.aggregate(parts, start, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, -i, F.lit(1)).cast("int"))
    return F.aggregate(F.transform(each, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d)), F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": lambda value: F.length(_digits(value)).between(13, 19) & _luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _row_id() -> Column:
    return F.xxhash64("doc_id", _text())


def _terms(text: Column) -> Column:
    """Distinct words outside e-mail addresses, the only personal data with letters."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(TERM), 0))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, row_id, text_id, per kind the spans of valid matches with their values, and the words of texts that have any."""
    texts = documents.select("doc_id", _row_id().alias("row_id"), F.xxhash64(_text()).alias("text_id"), _text().alias("text"))
    mark = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    found = texts.select("*", *[F.when(mark.get(k, F.lit(True)), matches(F.col("text"), p)).otherwise(F.array().cast(_SPANS)).alias(k) for k, p in PATTERNS.items()])
    valid = found.select("doc_id", "row_id", "text_id", "text", *[F.filter(k, lambda s: VALID[k](s["value"])).alias(k) for k in PATTERNS])
    some = reduce(Column.__or__, [F.size(k) > 0 for k in PATTERNS])
    return valid.withColumn("words", F.when(some, _terms(F.col("text")))).drop("text")


def revealing_terms(documents: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE) -> tuple[DataFrame, DataFrame]:
    """(term): the words that reveal a protected value of some text; and a short list of words too common to reveal any."""
    spark = documents.sparkSession
    entity = lambda kind: F.transform(kind, lambda s: F.xxhash64(F.lit(kind), F.lower(s["value"])))
    protected = found.where("words is not null").select("text_id", "words", F.array_distinct(F.concat(*[entity(k) for k in PATTERNS])).alias("entities")).dropDuplicates(["text_id"])
    protected = write_table(protected, spark, "protected-texts")
    entities = write_table(protected.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("texts")), spark, "entities")
    most = entities.agg(F.max("texts")).first()[0] or 0

    copies = write_table(documents.select(F.xxhash64(_text()).alias("copied")).groupBy("copied").agg(F.count("*").alias("copies")), spark, "text-copies")
    corpus = copies.count()
    several = write_table(copies.where("copies > 1"), spark, "copied-texts")
    # Each copy counts for its part of the text; counted before any join, a frequent word is one row per task when it is shuffled.
    weighted = documents.join(several, F.xxhash64(_text()) == F.col("copied"), "left").select(F.explode(_terms(_text())).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    holders = write_table(weighted.groupBy("term").agg(F.round(F.sum("part")).alias("holders")), spark, "term-holders")
    # A word in more texts than this reveals no value, even if it is in all texts of the most frequent one.
    limit = most**disclosure * corpus ** (1 - disclosure) + 1
    common = write_table(holders.where(F.col("holders") > max(limit, corpus / 1000)).select("term"), spark, "common-terms")
    rare = holders.where(F.col("holders") <= limit)
    wanted = protected.select(F.explode("words").alias("term")).distinct()
    rare = write_table(rare.join(wanted, "term", "left_semi"), spark, "rare-terms")

    pairs = protected.select("entities", F.explode("words").alias("term")).join(rare, "term").select("term", "holders", F.explode("entities").alias("entity"))
    together = pairs.groupBy("entity", "term").agg(F.count("*").alias("together"), F.first("holders").alias("holders")).join(entities, "entity")
    information = F.log(F.lit(float(corpus)) / F.col("texts"))
    mutual = F.log(F.col("together") / F.col("holders")) + information
    return write_table(together.where((information > 0) & (mutual >= disclosure * information)).select("term").distinct(), spark, "revealing-terms"), common


def protected_spans(documents: DataFrame) -> DataFrame:
    """doc_id, row_id, the spans of each kind, and `terms`, the spans of revealing words."""
    found = write_table(find_personal_data(documents), documents.sparkSession, "personal-data")
    rows = documents.select(_row_id().alias("row_id"), _text().alias("text"))
    revealing, common = revealing_terms(documents, found)
    # Common words are most of a text; without them, few are left to shuffle.
    uncommon = rows.select("row_id", F.explode(_terms(F.col("text"))).alias("term")).join(F.broadcast(common), "term", "left_anti")
    told = uncommon.join(revealing, "term").groupBy("row_id").agg(F.collect_set("term").alias("told"))
    spans = matches(F.col("text"), TERM, lambda value: F.array_contains("told", F.lower(value)))
    marked = rows.join(told, "row_id").select("row_id", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))).alias("terms")).dropDuplicates(["row_id"])
    outside = F.filter("terms", lambda t: ~F.exists("email", lambda e: (t["start"] < e["stop"]) & (t["stop"] > e["start"])))
    return found.drop("text_id", "words").join(marked, "row_id", "left").withColumn("terms", F.coalesce(outside, F.array().cast("array<struct<start:int,stop:int>>")))


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with personal data generalised to its kind, as in [email], and revealing words removed."""
    label = lambda kind, spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("label")))
    spans = F.array_sort(F.concat(*[label(f"[{k}]", F.col(k)) for k in PATTERNS], label("", F.col("terms"))))
    protected = protected_spans(documents).select(F.col("row_id").alias("protected_row"), spans.alias("spans")).where(F.size("spans") > 0).dropDuplicates(["protected_row"])
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("row_id"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.col("row.text")

    def replace(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["stop"]).alias("at"), done["text"].alias("text"))).otherwise(F.struct(s["stop"].alias("at"), F.concat(done["text"], before, s["label"]).alias("text")))

    clean = F.aggregate("spans", start, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    joined = rows.join(protected, F.col("row_id") == F.col("protected_row"), "left")
    return joined.select(*[F.when(F.col("spans").isNull(), text).otherwise(clean).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document: matches of each kind, a digest of their spans, and all spans with revealing words."""
    named = lambda kind, spans: F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["stop"].cast("string")))
    base = F.concat(*[named(k, F.col(k)) for k in PATTERNS])
    return protected_spans(documents).select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, named("term", F.col("terms"))), ",").alias("spans"),
    )
