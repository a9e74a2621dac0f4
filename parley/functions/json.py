"""Strict JSON parsing and field extraction on Spark's Variant type.

Topic messages and model answers are JSON text of unknown shape. Each text is
parsed once into a ``VARIANT`` column; fields are then read by path and typed
on demand, so a wrong type yields null instead of failing the job.

``try_parse_json`` already rejects single quotes, bare words, ``NaN`` and
leading zeros, but it stops after the first complete value and ignores what
follows. ``parse_strict`` adds that check: the text must also parse as the
only item of an array and as the value of an object's field. What follows a
value can close or continue one of the two, never both.

The helpers are DataFrame transforms that add one column per stage (parsed
value, field variant, field schema, typed value). Each costly expression is
then computed once per row and referenced by name, instead of being copied
into every expression that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_strict(df: DataFrame, text: str, out: str, objects_only: bool = False) -> DataFrame:
    """Add ``out``: the variant of column ``text`` when it is exactly one JSON value, else null.

    With ``objects_only`` anything but a JSON object gives null.
    """
    v, t = f"_{out}_parsed", F.col(text)
    df = df.withColumn(v, F.try_parse_json(t))
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    ok = F.col(v).isNotNull() & in_array.isNotNull() & in_object.isNotNull()
    if objects_only:
        ok = ok & F.schema_of_variant(F.col(v)).startswith("OBJECT")
    return df.withColumn(out, F.when(ok, F.col(v))).drop(v)


def kind_of_schema(x: Column, schema: Column) -> Column:
    """JSON kind from a variant and its ``schema_of_variant``; SQL NULL for a missing path."""
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def _value(mode: str, x: Column, s: Column) -> Column:
    k = kind_of_schema(x, s)
    as_string = F.try_variant_get(x, "$", "string")
    if mode == "variant":
        return x
    if mode == "kind":
        return k
    if mode == "present":
        return x.isNotNull()
    if mode == "object":
        return F.coalesce(k == "object", F.lit(False))
    if mode == "string":
        return F.when(k == "string", as_string)
    if mode == "text":
        return (
            F.when(k.isin("object", "array"), F.to_json(x))
            .when(k == "null", F.lit(None).cast("string"))
            .otherwise(as_string)
        )
    if mode == "string_list":
        return F.when(k == "array", F.try_variant_get(x, "$", "array<string>")).when(k == "string", F.array(as_string))
    if mode == "string_array":
        return F.when(k == "array", F.try_variant_get(x, "$", "array<string>"))
    if mode == "variant_array":
        return F.when(k == "array", F.try_variant_get(x, "$", "array<variant>"))
    if mode == "list_size":
        return F.coalesce(F.when(k == "array", F.size(F.try_variant_get(x, "$", "array<variant>"))), F.lit(0))
    if mode == "json_int":
        integral = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        return F.when(integral, F.try_variant_get(x, "$", "int")).when(
            (k == "string") & as_string.rlike("^[0-9]+$"), as_string.try_cast("int")
        )
    if mode == "json_bool":
        low = F.lower(as_string)
        return F.when(k == "boolean", F.try_variant_get(x, "$", "boolean")).when(
            (k == "string") & low.isin("true", "false"), low == "true"
        )
    raise ValueError(f"unknown extraction mode {mode!r}")


def extract(df: DataFrame, src: str, spec: list[tuple[str, str, str]]) -> DataFrame:
    """Add one column per ``(name, path, mode)`` read from the variant column ``src``.

    Modes: variant, kind, present, object, string (JSON strings only), text
    (strings as they are, numbers in short form, objects and arrays as JSON),
    string_list (a string becomes a one-item list), string_array,
    variant_array, list_size (0 when absent), json_int (a JSON integer or a
    digits-only string), json_bool (JSON booleans or 'true'/'false' in any
    case). A missing path gives null.
    """
    xs = [f"_x_{n}" for n, _, _ in spec]
    ss = [f"_s_{n}" for n, _, _ in spec]
    df = df.select("*", *[F.variant_get(F.col(src), p, "variant").alias(x) for x, (_, p, _) in zip(xs, spec)])
    df = df.select("*", *[F.schema_of_variant(F.col(x)).alias(s) for x, s in zip(xs, ss)])
    df = df.select("*", *[_value(m, F.col(x), F.col(s)).alias(n) for x, s, (n, _, m) in zip(xs, ss, spec)])
    return df.drop(*xs, *ss)


def integer_text(text: Column) -> Column:
    """Text as an int only when it is an optional minus and digits."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))
