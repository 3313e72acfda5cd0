"""Expressions for JSON documents with an unknown schema, using Spark's variant type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    json_array_length,
    left,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    parse_json,
    raise_error,
    regexp_count,
    regexp_extract_all,
    rint,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Reads a JSON object as a map of keys to values. Any other JSON value becomes null.
JSON_OBJECT_SCHEMA = "map<string,variant>"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a string, a number, or the text between them.
JSON_TOKEN = r""""(?:[^"\\]++|\\.)*+"|[-0-9][-+.0-9eE]*+|[^-"0-9]++"""


def parse_document(body: Column) -> Column:
    """Parse a body for `extract_path` and `extract_first_array`; null unless it is exactly one valid JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the body is
    wrapped in an array with its own hash as a sentinel, which is the second element only if nothing
    follows the body's value. A well-formed body that exceeds the variant size limit yields an empty
    document, which tells `extract_first_array` to parse it element by element.
    """
    sentinel = xxhash64(body)
    document = try_parse_json(
        concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = when(try_variant_get(document, "$[1]", "bigint") == sentinel, document)
    return validated.when(is_well_formed(body), parse_json(lit("[]")))


def is_well_formed(body: Column) -> Column:
    """Check whether a body of any size is exactly one JSON value, without materializing the value.

    Only a single value is valid both as an object member and as an array element.
    """
    sentinel = xxhash64(body)
    wrapped = concat(
        lit('{"body":'), body, lit(',"seal":'), sentinel.cast("string"), lit("}")
    )
    is_valid_member = from_json(wrapped, "seal bigint", STRICT_JSON_OPTIONS)[
        "seal"
    ].eqNullSafe(sentinel)
    return is_valid_member & json_array_length(
        concat(lit("["), body, lit("]"))
    ).eqNullSafe(1)


def extract_path(document: Column, path: str, data_type: str) -> Column:
    """Extract the value at a path such as `.results`; null if it is missing or cannot be cast to `data_type`."""
    return try_variant_get(document, f"$[0]{path}", data_type)


def extract_first_array(
    body: Column, document: Column, keys: Sequence[str], element_type: str
) -> Column:
    """Extract the first array found under one of `keys`, where an empty key means the document root.

    Elements that cannot be cast to `element_type` are null. A body that exceeds the variant size limit is
    parsed into one variant per element; if that also fails, the job raises rather than silently losing data.
    """

    def parse_elements(key: str) -> Column:
        return (
            from_json(body, f"{key} array<variant>")[key]
            if key
            else from_json(body, "array<variant>")
        )

    size_error = raise_error(
        concat(lit("a JSON value is too large to read: "), left(body, lit(200)))
    )
    fallback = transform(
        coalesce(*map(parse_elements, keys), size_error),
        lambda x: try_variant_get(x, "$", element_type),
    )
    extracted = coalesce(
        *(
            extract_path(document, key and f".{key}", f"array<{element_type}>")
            for key in keys
        )
    )
    is_too_large = (
        document.isNotNull() & try_variant_get(document, "$[1]", "bigint").isNull()
    )
    return when(is_too_large, fallback).otherwise(extracted)


def normalize_json_numbers(json_text: Column) -> Column:
    """Rewrite JSON text so that equal numbers, such as 100, 100.0 and 1e2, share one canonical form."""

    def normalize_token(token: Column) -> Column:
        number = token.try_cast("double")
        integer = when(number == rint(number), number.try_cast("bigint"))
        is_decimal = token.rlike(r"\A-?[0-9]++[.eE]")
        return when(
            is_decimal, coalesce(integer.cast("string"), number.cast("string"))
        ).otherwise(token)

    normalized = array_join(
        transform(regexp_extract_all(json_text, lit(JSON_TOKEN), 0), normalize_token),
        "",
    )
    return when(json_text.rlike("[0-9][.eE]"), normalized).otherwise(json_text)


def build_field_map(names: Column, values: Column) -> Column:
    """Build a map of fields. Names that collide after lowercasing are suffixed: `name#2`, `name#3` and so on."""

    def suffix_duplicate(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return when(occurrence == 1, name).otherwise(concat_ws("#", name, occurrence))

    are_distinct = size(array_distinct(names)) == size(names)
    return map_from_arrays(
        when(are_distinct, names).otherwise(transform(names, suffix_duplicate)), values
    )


def starts_with_json_object(body: Column) -> Column:
    return body.rlike(r"\A\s*+\{")


def leaves(record: Column) -> Column:
    """Flatten a `JSON_OBJECT_SCHEMA` map of any depth into an array of `(name, kind, value)`.

    Names are lowercased, dot-separated paths. `kind` is text, flag, number or list, and
    `value` is the raw text for strings and JSON for any other type. Nulls are dropped.

    Each `aggregate` step flattens one nesting level. The number of objects bounds the depth and sets the step count.
    """

    def build_nodes(members: Column, prefix: Column | None = None) -> Column:
        def build_node(member: Column) -> Column:
            key = lower(member["key"])
            name = key if prefix is None else concat(prefix, lit("."), key)
            value_type = schema_of_variant(member["value"])
            return struct(
                name.alias("name"),
                value_type.alias("type"),
                member["value"].alias("value"),
            )

        return transform(map_entries(members), build_node)

    def is_object(node: Column) -> Column:
        return node["type"].startswith("OBJECT")

    def expand_node(node: Column) -> Column:
        children = build_nodes(node["value"].cast(JSON_OBJECT_SCHEMA), node["name"])
        return when(is_object(node), children).otherwise(array(node))

    def flatten_one_level(nodes: Column, _step: Column) -> Column:
        return when(
            exists(nodes, is_object), flatten(transform(nodes, expand_node))
        ).otherwise(nodes)

    def flatten_node(node: Column) -> Column:
        steps = array_repeat(lit(0), regexp_count(node["type"], lit("OBJECT<")))
        initial = array(node)
        return when(
            is_object(node), aggregate(steps, initial, flatten_one_level)
        ).otherwise(initial)

    def build_leaf(node: Column) -> Column:
        kind = (
            when(node["type"] == "STRING", "text")
            .when(node["type"] == "BOOLEAN", "flag")
            .when(node["type"].startswith("ARRAY"), "list")
            .otherwise("number")
        )
        value = node["value"].cast("string")
        return struct(
            node["name"].alias("name"), kind.alias("kind"), value.alias("value")
        )

    nodes = flatten(transform(build_nodes(record), flatten_node))
    return transform(F.filter(nodes, lambda node: node["type"] != "VOID"), build_leaf)
