"""Stable identifiers and content hashes built from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

# Separator (SYMBOL FOR UNIT SEPARATOR) and null marker of content references.
UNIT_SEPARATOR = "␟"
NULL_MARK = "∅"


def reading_id(source, pdl, time_text, tag) -> Column:
    """First 16 hex digits of md5('source|pdl|time|tag'); a null tag is empty."""
    parts = [F.coalesce(c, F.lit("")) for c in (source, pdl, time_text, tag)]
    return F.substring(F.md5(F.concat_ws("|", *parts)), 1, 16)


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, always with a decimal point.

    Spark writes 1.2345678E7 and 1.0E-4 where the shortest positional form is
    12345678.0 and 0.0001; those ranges are rewritten from the mantissa digits.
    """
    s = c.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.when(neg, F.substring(s, 2, 400)).otherwise(s)
    has_exp = F.contains(body, F.lit("E"))
    mant = F.split_part(body, F.lit("E"), F.lit(1))
    expo = F.split_part(body, F.lit("E"), F.lit(2)).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    digits = F.when(digits.rlike("^[0-9]0$"), F.substring(digits, 1, 1)).otherwise(digits)
    n = F.length(digits)
    big = F.when(
        n - 1 <= expo,
        F.concat(digits, F.repeat(F.lit("0"), expo - (n - 1)), F.lit(".0")),
    ).otherwise(F.concat(F.substring(digits, 1, expo + 1), F.lit("."), F.substring(digits, expo + 2, 400)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -expo - 1), digits)
    sci = F.concat(
        F.when(F.length(digits) > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 400)))
        .otherwise(digits),
        F.lit("e"),
        F.when(expo < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(expo).cast("string"), 2, "0"),
    )
    rewritten = (
        F.when(~has_exp, body)
        .when((expo >= 0) & (expo < 16), big)
        .when(expo == -4, small)
        .otherwise(sci)
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), rewritten))


def instant_text(c: Column) -> Column:
    """ISO text of an instant in Paris time with its offset: 2025-03-01T00:00:00+01:00."""
    from wattflow.functions.civil import civil_wall

    wall = civil_wall(c)
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    offset = F.timestamp_diff("MINUTE", utc_wall, wall)
    micros = F.unix_micros(c) % 1_000_000
    return F.concat(
        F.to_date(wall).cast("string"),
        F.format_string("T%02d:%02d:%02d", F.hour(wall), F.minute(wall), F.second(wall)),
        F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit("")),
        F.format_string("%s%02d:%02d", F.when(offset < 0, "-").otherwise("+"), (F.abs(offset) / 60).cast("int"), (F.abs(offset) % 60).cast("int")),
    )


def json_text(c: Column, dtype, nulls: bool = True) -> Column:
    """Key-sorted JSON with ', ' and ': ' separators, text unescaped (simple values); null fields are kept if `nulls`.

    Top-level struct fields and map keys are sorted here; structs nested in
    arrays are expected to be built with their fields in name order.
    """
    if isinstance(dtype, StructType):
        c = F.struct(*[c[f].alias(f) for f in sorted(dtype.fieldNames())])
    elif isinstance(dtype, MapType):
        c = F.map_from_entries(F.array_sort(F.map_entries(c)))
    raw = F.to_json(c, {"ignoreNullFields": str(not nulls).lower()})
    return F.regexp_replace(F.regexp_replace(raw, '":', '": '), r',(?=["{\[0-9ntf-])', ', ')


def canonical_text(df, name: str, nested_nulls: bool = True) -> Column:
    """Canonical text of one column for content hashing; null is the null mark.

    Doubles in shortest round-trip form, dates yyyy-MM-dd, instants ISO with
    their Paris offset, booleans True/False, nested values as key-sorted JSON.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        text = double_text(c.cast("double"))
    elif isinstance(dtype, DateType):
        text = c.cast("string")
    elif isinstance(dtype, TimestampType):
        text = instant_text(c)
    elif isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, (StructType, MapType, ArrayType)):
        text = json_text(c, dtype, nested_nulls)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def content_reference(df, columns: list[str], nested_nulls: bool = True) -> Column:
    """First 16 hex digits of sha256 over the columns' canonical texts.

    Double columns are formatted together inside one higher-order function over
    an array of them: the formatting expression is large, and repeating it per
    column would overflow the size of one generated method.
    """
    doubles = [c for c in columns if isinstance(df.schema[c].dataType, (DoubleType, FloatType))]
    texts = F.transform(F.array(*[F.col(c).cast("double") for c in doubles]), double_text) if doubles else None
    parts = []
    for c in columns:
        if c in doubles:
            parts.append(F.coalesce(F.get(texts, doubles.index(c)), F.lit(NULL_MARK)))
        else:
            parts.append(canonical_text(df, c, nested_nulls))
    return F.substring(F.sha2(F.concat_ws(UNIT_SEPARATOR, *parts), 256), 1, 16)
