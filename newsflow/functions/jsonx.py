"""JSON inspection with Spark's VARIANT type.

``try_parse_json`` gives a typed, lossless parse that tells an object from an
array, a number or JSON null, which ``from_json`` with a schema cannot (it
coerces ``5`` to ``"5"``).  Everything here is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` plus ``out``: ``text`` parsed as exactly one JSON value, else null.

    Spark's parser stops after the first value and ignores what follows.  So the text is
    parsed as the first element of an array whose only other element is the text's own
    hash: that array has the expected form just if the whole text is one value, with JSON
    white space around it allowed.  Of repeated fields the last one counts.

    Each step is its own column, so the parse runs once and later expressions refer to
    its result.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw, mark = "_raw_" + out, F.xxhash64(text)
    wrapped = F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]"))
    whole = (F.try_variant_get(F.col(raw), "$[1]", "bigint") == mark) & \
        F.try_variant_get(F.col(raw), "$[2]", "variant").isNull()
    return (df.withColumn(raw, F.try_parse_json(wrapped))
              .withColumn(out, F.when(whole, F.try_variant_get(F.col(raw), "$[0]", "variant")))
              .drop(raw))


def with_kind(df: DataFrame, v: str, out: str) -> DataFrame:
    """``df`` plus ``out``, the JSON kind of variant column ``v``."""
    schema = "_schema_" + out
    return (df.withColumn(schema, F.schema_of_variant(F.col(v)))
              .withColumn(out, kind_of_schema(F.col(v), F.col(schema)))
              .drop(schema))


def kind_of_schema(v: Column, schema: Column) -> Column:
    """'object', 'array', 'string', 'null', 'number', 'boolean' or null."""
    return (F.when(v.isNull(), F.lit(None))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant expression (see ``kind_of_schema``)."""
    return kind_of_schema(v, F.schema_of_variant(v))


def field(v: Column, name: str) -> Column:
    """A field of a JSON object as a variant (SQL null when absent)."""
    path = "$." + name if name.isidentifier() else "$['" + name + "']"
    return F.try_variant_get(v, path, "variant")


def with_string_fields(df: DataFrame, v: str, fields: dict[str, str]) -> DataFrame:
    """Add one column per ``{out: json_name}``: the field's text when it is a
    JSON string; null when absent, JSON null or another type.

    The field is extracted once into a temporary column and typed from it.
    """
    out = df
    temps = []
    for name, json_name in fields.items():
        f, fs = "_field_" + name, "_fieldschema_" + name
        temps += [f, fs]
        out = (out.withColumn(f, field(F.col(v), json_name))
                  .withColumn(fs, F.schema_of_variant(F.col(f))))
    for name in fields:
        f, fs = "_field_" + name, "_fieldschema_" + name
        out = out.withColumn(name, F.when(F.col(fs) == "STRING",
                                          F.try_variant_get(F.col(f), "$", "string")))
    return out.drop(*temps)


def array_field(v: Column, name: str) -> Column:
    """A field that is a JSON array, as ``array<variant>``; null otherwise."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f).startswith("ARRAY"),
                  F.try_variant_get(f, "$", "array<variant>"))
