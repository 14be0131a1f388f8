"""ERP exports as tables: normalising exported records and walking relations.

The ERP appears here as exported JSON records, one file set per model.  A
relation walk is an explode of the id list and an equi-join on the target's
id, so it scales with the tables instead of calling the ERP per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def normalize_erp_export(df: DataFrame, model: str, many_to_one: list[str] = ()) -> DataFrame:
    """ERP records to a table.

    `False` standing for "empty" becomes null in non-boolean fields (exports
    read with those fields as strings), `id` becomes `<model>_id`, and a
    many-to-one field exported as `[id, label]` keeps its id.
    """
    out = df
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        if name in many_to_one and isinstance(dtype, ArrayType):
            out = out.withColumn(name, F.get(F.col(name), 0).try_cast("long"))
        elif isinstance(dtype, StringType):
            out = out.withColumn(name, F.when(F.col(name) != "false", F.col(name)))
    model_id = model.replace(".", "_") + "_id"
    return out.withColumnRenamed("id", model_id)


def follow(df: DataFrame, field: str, target: DataFrame, target_key: str = "id", suffix: str = "") -> DataFrame:
    """Inner walk from `df` through the id (or id list) in `field` to `target` rows.

    Clashing target columns get `_<suffix>` appended.
    """
    return _walk(df, field, target, target_key, suffix, "inner")


def enrich(df: DataFrame, field: str, target: DataFrame, target_key: str = "id", suffix: str = "") -> DataFrame:
    """Left walk: like `follow`, keeping rows with no match."""
    return _walk(df, field, target, target_key, suffix, "left")


def _walk(df, field, target, target_key, suffix, how):
    dtype = df.schema[field].dataType
    src = df.withColumn("_walk_id", F.explode_outer(field) if isinstance(dtype, ArrayType) else F.col(field))
    renamed = target
    for c in target.columns:
        if c == target_key:
            renamed = renamed.withColumnRenamed(c, "_walk_key")
        elif c in df.columns or c == "_walk_id":
            renamed = renamed.withColumnRenamed(c, f"{c}_{suffix or 'cible'}")
    joined = src.join(renamed, src["_walk_id"] == renamed["_walk_key"], how)
    return joined.drop("_walk_key").withColumnRenamed("_walk_id", f"{field}_suivi")


def record_url(base: str, model: str, record_id) -> F.Column:
    """Link to an ERP record's form view."""
    rid = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.format_string(f"{base.rstrip('/')}/web#id=%d&model={model}&view_type=form", rid)
