"""Parsing of listing API responses: JSON objects with a `result` array of loosely typed items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from roomtide.functions.binding import materialize_columns, let
from roomtide.functions.numbers import whole_number

_WRAPPER_SCHEMA = "struct<values: array<struct<result: array<{item}>>>, ended: boolean>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_items(payloads_df: DataFrame, endpoint: str, *fields: str) -> DataFrame:
    """Return an endpoint's payloads with `body` parsed into `items`, the given fields of each result as variants.

    `items` is null unless the entire body is a JSON object with a `result` array. An item that is not an object gets
    null fields and does not affect the other items.
    """
    # Spark stops parsing after the first JSON value. A sentinel field after the body detects trailing content.
    wrapped_body = concat(lit('{"values":['), "body", lit('],"ended":true}'))
    item_schema = ", ".join(f"{name} variant" for name in fields)

    def extract_fields(item: Column) -> Column:
        return struct(
            *(
                try_variant_get(item, f"$.{name}", "variant").alias(name)
                for name in fields
            )
        )

    items = coalesce(
        transform(
            _unwrap_result(
                try_parse_json(wrapped_body).try_cast(
                    _WRAPPER_SCHEMA.format(item="variant")
                )
            ),
            extract_fields,
        ),
        # Fall back to from_json for duplicate keys, which are valid JSON but not allowed in a variant. The last value wins.
        transform(
            _unwrap_result(
                from_json(
                    wrapped_body,
                    _WRAPPER_SCHEMA.format(item="string"),
                    _STRICT_JSON_OPTIONS,
                )
            ),
            lambda item: from_json(item, item_schema, _STRICT_JSON_OPTIONS),
        ),
    )
    return (
        payloads_df.filter(col("endpoint") == endpoint)
        .select("*", materialize_columns(items=items))
        .drop("body")
    )


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_id(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer or a string of digits; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint")).otherwise(
        whole_number(json_string(value))
    )


def _unwrap_result(wrapper: Column) -> Column:
    return let(
        wrapper,
        lambda parsed: when(
            parsed["ended"] & (size(parsed["values"]) == 1),
            parsed["values"][0]["result"],
        ),
    )
