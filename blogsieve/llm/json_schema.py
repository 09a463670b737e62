"""Canonical JSON serialization, and validation for the JSON Schema subset used by tool arguments."""

import json
import math
from collections.abc import Iterator, Mapping
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# The schema keywords for the minimum and maximum value, or length, of each type.
_BOUNDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}

_KEYWORDS = {
    *("type", "enum", "properties", "required", "additionalProperties", "items"),
    *(keyword for pair in _BOUNDS.values() for keyword in pair),
    *("title", "description", "default", "examples"),
}


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number.")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def canonical(value: Any) -> str:
    """Serialize to JSON with sorted keys and no optional whitespace or escapes."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_object(text: str) -> dict | None:
    """Parse a JSON object, normalizing ``2.0`` to ``2``. Return None for any other input."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        # An escape sequence can produce a lone surrogate, which cannot be encoded as UTF-8.
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses keywords that ``find_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(
            f"These schema keywords are not supported: {sorted(unsupported)}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def find_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and the failing keyword of each schema violation in the value."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}: not allowed"
        return
    type_names = schema.get("type", list(_TYPES))
    type_names = [type_names] if isinstance(type_names, str) else type_names
    if not any(type(value) in _TYPES[name] for name in type_names):
        yield f"{path}: type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if type(value) in _BOUNDS:
        min_keyword, max_keyword = _BOUNDS[type(value)]
        actual = len(value) if isinstance(value, str | list) else value
        if actual < schema.get(min_keyword, actual):
            yield f"{path}: {min_keyword}"
        if actual > schema.get(max_keyword, actual):
            yield f"{path}: {max_keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing = [key for key in schema.get("required", ()) if key not in value]
        yield from (f"{path}.{key}: required" for key in missing)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from find_violations(value[key], subschema, f"{path}.{key}")
