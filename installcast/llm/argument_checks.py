"""Column expressions that validate JSON values against the subset of JSON Schema used by tool definitions."""

import json
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    exists,
    flatten,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    sort_array,
    to_json,
    transform,
    when,
)

# Patterns matching the start of the canonical JSON for each type.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "integer": r"-?\d+$",
    "number": r"-?\d",
    "boolean": "true|false",
    "null": "null",
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of "<keyword> <path>". A missing value has none.

    Unsupported keywords raise a `ValueError`, so that no constraint is silently skipped.
    """
    if unsupported := sorted(
        schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"the keywords {unsupported} at {path} are not supported")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")
    return merge_errors(
        [*_value_checks(value, schema, path), *_object_checks(value, schema, path)]
    )


def error_if(condition: Column, error: str) -> Column:
    return when(condition, array(lit(error)))


def merge_errors(error_arrays: Iterable[Column]) -> Column:
    """Merge error arrays into one sorted, deduplicated array, ignoring null arrays."""
    empty = array().cast("array<string>")
    return sort_array(
        array_distinct(flatten(array_compact(array(empty, *error_arrays))))
    )


def _value_checks(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    json_text = to_json(value)
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        pattern = "|".join(_TYPE_PATTERNS[name] for name in types)
        yield error_if(~json_text.rlike(f"^({pattern})"), f"type {path}")
    if "enum" in schema:
        allowed = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        yield error_if(~json_text.isin(allowed), f"enum {path}")
    if "minimum" in schema:
        yield error_if(
            json_text.try_cast("double") < schema["minimum"], f"minimum {path}"
        )
    if "maximum" in schema:
        yield error_if(
            json_text.try_cast("double") > schema["maximum"], f"maximum {path}"
        )
    if "items" in schema:
        items = value.try_cast("array<variant>")
        yield flatten(
            transform(
                items,
                lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
            )
        )


def _object_checks(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    members = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    for name, member_schema in properties.items():
        yield find_schema_violations(members[name], member_schema, f"{path}.{name}")
    for name in schema.get("required", ()):
        yield error_if(~map_contains_key(members, name), f"required {path}.{name}")
    if not schema.get("additionalProperties", True):
        has_extra_keys = exists(
            map_keys(members), lambda name: ~name.isin(list(properties))
        )
        yield error_if(has_extra_keys, f"additionalProperties {path}")
