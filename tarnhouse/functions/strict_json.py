"""Strict JSON parsing on top of Spark's VARIANT type.

``from_json`` coerces numbers to strings, accepts single quotes and ignores anything after the
first value. Here the input is valid only if it is one complete JSON object, and a field of the
wrong type becomes null without affecting other fields. Spark's parser has a maximum nesting depth
of 1,000, so more deeply nested input is treated as invalid.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from tarnhouse.functions.sql import prevent_inlining, quote_name, quote_literal
from tarnhouse.runtime import session_settings

# Regex for the contents of a JSON string, excluding the enclosing quotes.
STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# The parser rejects numbers over 1,000 characters long. With each of its three parts truncated to
# this many digits, a number either still overflows every column type or rounds to the same value.
_LONG_DIGITS = rf'("{STRING_BODY}"?)|(\d{{320}})\d++'

_SETTING_LOCK = threading.Lock()

# The VARIANT types accepted for each Spark column type.
_ACCEPTED_TYPES = {
    IntegerType: "'BIGINT'",
    LongType: "'BIGINT'",
    DecimalType: "'BIGINT', 'DECIMAL', 'DOUBLE'",
    DoubleType: "'BIGINT', 'DECIMAL', 'DOUBLE'",
    BooleanType: "'BOOLEAN'",
    StringType: "'STRING'",
}


def with_json_fields(df: DataFrame, column: str, schema: str = "struct<>") -> DataFrame:
    """Parse ``column`` once and add one column per field of ``schema``, a DDL string.

    Also adds ``is_json_object``; where it is false, all fields are null. Field names are
    case-sensitive, decimals round half up and numbers that overflow their column become null. For
    duplicate keys, the last value is used.
    """
    struct_type = StructType.fromDDL(schema)
    text = quote_name(column)
    truncated = f"regexp_replace({text}, {quote_literal(_LONG_DIGITS)}, '$1$2')"
    sanitized = f"if(octet_length({text}) > 1000, {truncated}, {text})"
    # Use the input's hash as a sentinel, since the input cannot contain its own hash. If the
    # sentinel is the second array element, the object has no trailing content.
    wrapped = f"""'[' || {sanitized} || ',"' || xxhash64({text}) || '"]'"""
    parsed = try_parse(df.sparkSession, wrapped)
    is_complete = (
        f"try_variant_get(_parsed, '$[1]', 'string') = string(xxhash64({text}))"
    )
    untyped = f"try_variant_get(_parsed, '$[0]', '{_variant_type_ddl(struct_type)}')"
    fields = [
        f"{_cast_variant_sql(f'_object.{quote_name(field.name)}', field.dataType)} AS {quote_name(field.name)}"
        for field in struct_type
    ]
    return (
        df.withColumn("_parsed", prevent_inlining(parsed))
        .withColumn(
            "_object", prevent_inlining(F.expr(f"if({is_complete}, {untyped}, NULL)"))
        )
        .selectExpr(
            *map(quote_name, df.columns),
            "_object IS NOT NULL AS is_json_object",
            *fields,
        )
    )


def try_parse(spark: SparkSession, json_sql: str) -> Column:
    """Apply ``try_parse_json`` to a SQL expression, allowing duplicate keys.

    Spark only exposes this as a session setting, which it reads during query optimization. Building
    the replacement expression here captures the setting, so the caller's session can be restored.
    """
    sql = spark._jvm.org.apache.spark.sql
    input_expr = (
        spark._jsparkSession.sessionState().sqlParser().parseExpression(json_sql)
    )
    with _SETTING_LOCK, session_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        sql.classic.SparkSession.setActiveSession(spark._jsparkSession)
        parse_expr = sql.catalyst.expressions.variant.ParseJson(
            input_expr, False
        ).replacement()
    return Column(sql.classic.ExpressionUtils.column(parse_expr))


def _variant_type_ddl(dtype: DataType) -> str:
    """Return the DDL for ``dtype``, keeping structs and arrays but making leaf types VARIANT."""
    if isinstance(dtype, ArrayType):
        return f"ARRAY<{_variant_type_ddl(dtype.elementType)}>"
    if isinstance(dtype, StructType):
        fields = (
            f"{quote_name(field.name)}: {_variant_type_ddl(field.dataType)}"
            for field in dtype
        )
        return f"STRUCT<{', '.join(fields)}>"
    return "VARIANT"


def _cast_variant_sql(value: str, dtype: DataType) -> str:
    """Build SQL to cast an untyped value to ``dtype``, with null for mismatched JSON types."""
    if isinstance(dtype, VariantType):
        return value
    if isinstance(dtype, ArrayType):
        return f"transform({value}, element -> {_cast_variant_sql('element', dtype.elementType)})"
    if isinstance(dtype, StructType):
        field_types = [(quote_name(field.name), field.dataType) for field in dtype]
        fields = (
            f"{_cast_variant_sql(f'{value}.{name}', t)} AS {name}"
            for name, t in field_types
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    type_matches = f"substring_index(schema_of_variant({value}), '(', 1) IN ({_ACCEPTED_TYPES[type(dtype)]})"
    return f"if({type_matches}, try_cast({value} AS {dtype.simpleString()}), NULL)"
