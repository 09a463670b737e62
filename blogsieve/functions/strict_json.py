"""Strict JSON parsing that rejects input unless the entire string is the expected value.

``from_json`` stops after the first value, so it accepts ``{...} junk`` and two concatenated
arrays. To detect this, a sentinel record containing the input's hash is appended before
parsing. The input is valid if and only if the parser reaches that record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, bind, trim_ascii
from blogsieve.schemas import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def _drop_last_char(text: Column) -> Column:
    return F.left(text, F.length(text) - 1)


def _cast_to_type(text: Column, data_type: str) -> Column:
    return (
        F.from_json(text, data_type)
        if data_type.startswith("array")
        else text.try_cast(data_type)
    )


def _parse_objects(objects_json: Column, fields: dict[str, str]) -> Column:
    """Parse comma-separated JSON objects into an array of structs, or null for any other input."""
    checksum = F.xxhash64(objects_json).cast("string")
    comma = F.when(objects_json.rlike(r"\A[ \t\r\n]*\z"), "").otherwise(",")
    with_sentinel = F.concat(
        F.lit("["),
        objects_json,
        comma,
        F.lit(f'{{"{_END_SENTINEL}":"'),
        checksum,
        F.lit('"}]'),
    )
    # Read every value as a string first, so that a type mismatch only nulls out that field.
    string_schema = to_ddl(dict.fromkeys([*fields, _END_SENTINEL], "string"))

    def cast_fields(record: Column) -> Column:
        return F.struct(
            *[
                _cast_to_type(record[key], dtype).alias(key)
                for key, dtype in fields.items()
            ]
        )

    def validate_and_cast(records: Column) -> Column:
        has_sentinel = F.try_element_at(records, F.lit(-1))[_END_SENTINEL] == checksum
        is_valid = has_sentinel & F.forall(records, lambda record: record.isNotNull())
        return F.when(
            is_valid, F.transform(F.slice(records, 1, F.size(records) - 1), cast_fields)
        )

    return bind(
        F.from_json(
            with_sentinel, f"array<struct<{string_schema}>>", _STRICT_JSON_OPTIONS
        ),
        validate_and_cast,
    )


def parse_array(text: ColumnOrName, fields: dict[str, str]) -> Column:
    """Parse text that is exactly one JSON array of objects. Return null for any other input."""

    def parse(trimmed: Column) -> Column:
        array_body = F.substr(_drop_last_char(trimmed), F.lit(2))
        return F.when(
            trimmed.startswith("[") & trimmed.endswith("]"),
            bind(array_body, lambda objects_json: _parse_objects(objects_json, fields)),
        )

    return bind(trim_ascii(text), parse)


def parse_line(line: ColumnOrName, fields: dict[str, str]) -> Column:
    """Parse a line that contains exactly one JSON object. Return null for any other input.

    One trailing comma is allowed, since the crawler writes arrays with one element per line.
    """

    def parse(trimmed: Column) -> Column:
        without_comma = F.when(
            trimmed.endswith(","), _drop_last_char(trimmed)
        ).otherwise(trimmed)
        records = bind(
            without_comma, lambda objects_json: _parse_objects(objects_json, fields)
        )
        single_record = bind(
            records, lambda parsed: F.when(F.size(parsed) == 1, parsed[0])
        )
        return F.when(trimmed.startswith("{"), single_record)

    return bind(trim_ascii(line), parse)


def infer_field_types(json_object: ColumnOrName) -> Column:
    """Return a valid JSON object's top-level fields as ``array<struct<field_name, json_type>>``.

    For duplicate keys, the last value is used.
    """
    # 1 and "1" are identical when read as strings, so prefix every JSON string with 's'.
    prefixed_json = F.regexp_replace(trim_ascii(json_object), _STRING_TOKEN, '"s$1"')

    def infer_json_type(value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def describe_fields(reversed_entries: Column) -> Column:
        def describe_field(name: Column) -> Column:
            entry = F.element_at(
                reversed_entries,
                F.array_position(reversed_entries["key"], name).cast("int"),
            )
            return F.struct(
                F.substr(name, F.lit(2)).alias("field_name"),
                bind(entry["value"], infer_json_type).alias("json_type"),
            )

        return F.transform(F.array_distinct(reversed_entries["key"]), describe_field)

    return bind(
        F.reverse(F.map_entries(F.from_json(prefixed_json, "map<string, string>"))),
        describe_fields,
    )
