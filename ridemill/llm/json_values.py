"""Strict JSON parsing, JSON Schema validation and canonical serialisation."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each constraint keyword to the JSON type it applies to and its predicate.
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
}
STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "properties",
    "required",
    "additionalProperties",
    "items",
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# An object with only this key is a reference to a call's result; its value is the call id.
RESULT_REF_KEY = "$result"

MAX_DEPTH = 64

Schema = Mapping | bool


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _get_children(value: object) -> list:
    return (
        list(value.values())
        if type(value) is dict
        else value if type(value) is list else []
    )


def parse_json(text: str) -> object:
    """Parse JSON, normalising `1.0` to `1`. Raise `ValueError` if invalid or nested too deeply."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
    except RecursionError as error:
        raise ValueError("JSON is nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (
            level := [child for parent in level for child in _get_children(parent)]
        ):
            return value
    raise ValueError("JSON is nested too deeply")


def canonical(value: object) -> str:
    """Serialise to compact JSON with sorted keys, escaping only where UTF-8 or JSON requires it."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode(errors="backslashreplace").decode()


def _is_result_ref(value: object) -> bool:
    return (
        type(value) is dict
        and len(value) == 1
        and type(value.get(RESULT_REF_KEY)) is str
    )


def results_used(value: object) -> set[str]:
    """Return the ids of the calls whose results `value` references, at any depth."""
    if _is_result_ref(value):
        return {value[RESULT_REF_KEY]}
    return set().union(*map(results_used, _get_children(value)))


def check_schema_supported(schema: Schema) -> None:
    """Raise `ValueError` if the schema has a keyword that `violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - STRUCTURAL_KEYWORDS
        - ANNOTATION_KEYWORDS
        - LIMIT_KEYWORDS.keys()
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    child_schemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *child_schemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema_supported(subschema)


def _matches_enum(value: object, choices: list) -> bool:
    """Check membership using JSON equality, where `1.0` equals `1` but `true` does not."""
    return canonical(value) in map(canonical, parse_json(canonical(choices)))


def violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation. Result references match any type."""
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or _is_result_ref(value):
        return
    value_types = {
        name for name, python_types in JSON_TYPES.items() if type(value) in python_types
    }
    allowed_types = schema.get("type", JSON_TYPES)
    if value_types.isdisjoint(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        yield f"{path} type"
    if "enum" in schema and not _matches_enum(value, schema["enum"]):
        yield f"{path} enum"
    if all(any(violations(value, choice)) for choice in schema.get("anyOf", [True])):
        yield f"{path} anyOf"
    for keyword, (json_type, predicate) in LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and json_type in value_types
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"

    if "object" in value_types:
        yield from (
            f"{path}.{k} required" for k in schema.get("required", ()) if k not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from violations(
                value[key], subschema, f"{path}.{canonical(key)[1:-1]}"
            )
    elif "array" in value_types:
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
