"""SQL expression builders for strict JSON parsing with `from_json`.

On its own, `from_json` ignores content after the first value, returns partial results for malformed documents
and coerces any value to a string. A truncated or wrongly typed response must not be treated as valid, so these
helpers accept a document only if all of it is valid.
"""

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from marketbars.functions.evaluation import let

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_document(json_str: str, schema: str, condition: str) -> str:
    """Parse `json_str` as exactly one JSON value of type `schema`; return null if it is invalid or fails `condition`.

    `condition` refers to the parsed value as `doc`. Declare string fields as `variant`, validate them with
    `is_string`, and read them with `string(...)`. For duplicate keys, only the last value is used. `from_json` also
    type-checks the earlier values, so rejected input is parsed again with those removed.
    """
    parsed, fallback = (
        f"get(filter({_parse_single_value(source, schema)}, doc -> {condition}), 0)"
        for source in (json_str, _deduplicate_keys(json_str, DataType.fromDDL(schema)))
    )
    return f"coalesce({parsed}, {fallback})"


def is_string(*fields: str) -> str:
    """Check whether every given variant field is a JSON string, null or missing."""
    return " AND ".join(
        f"({field} IS NULL OR schema_of_variant({field}) IN ('STRING', 'VOID'))"
        for field in fields
    )


def all_match(var_name: str, array_expr: str, condition: str) -> str:
    """Check whether every array element, bound to `var_name`, meets `condition`. A null array counts as empty."""
    return f"({array_expr} IS NULL OR forall({array_expr}, {var_name} -> {condition}))"


def _parse_single_value(json_str: str, schema: str) -> str:
    """Parse `json_str` into a single-element array, or return null if it is not exactly one valid value.

    The input is parsed inside a wrapper object, which has exactly its two keys only if the input is complete and has
    no trailing content. The second key is a hash of the input, so the input cannot inject it and close the wrapper.
    """
    sentinel_key = "string(xxhash64(raw))"
    wrapped = f"""concat('{{"_wrapper":{{"doc":[', raw, '],"', {sentinel_key}, '":null}}}}')"""
    parsed = f"from_json({wrapped}, '_wrapper map<string, array<{schema}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"p.corrupt IS NULL AND map_keys(p._wrapper) = array('doc', {sentinel_key}) AND size(p._wrapper.doc) = 1"
    return let(
        "raw", json_str, let("p", parsed, f"IF({is_valid}, p._wrapper.doc, NULL)")
    )


def _deduplicate_keys(json_str: str, schema: DataType) -> str:
    """Rewrite JSON to keep only the last occurrence of each key in `schema`. Invalid JSON yields null.

    Fields are read as strings, which accepts any type and keeps the last duplicate. Every JSON string is first
    prefixed with `_` to distinguish it from the serialized form of other values.
    """
    prefixed = f"""regexp_replace({json_str}, r'{_JSON_STRING_PATTERN}', '"_$1"')"""
    return let(
        "part0",
        f"get({_parse_single_value(prefixed, 'string')}, 0)",
        _rebuild_json("part0", schema, 1),
    )


def _rebuild_json(value: str, schema: DataType, depth: int) -> str:
    var = f"part{depth}"
    leaf = f"IF(startswith({value}, '_'), {_to_json_string(value)}, coalesce({value}, 'null'))"
    match schema:
        case ArrayType():
            element = _rebuild_json(var, schema.elementType, depth + 1)
            brackets = "[]"
            items = (
                f"transform(from_json({value}, 'array<string>'), {var} -> {element})"
            )
        case StructType():
            fields_ddl = ", ".join(f"`_{name}`: string" for name in schema.names)
            field_exprs = (
                f"""'"{field.name}":' || {_rebuild_json(f"{var}.`_{field.name}`", field.dataType, depth + 1)}"""
                for field in schema
            )
            parsed = f"from_json({value}, 'struct<{fields_ddl}>')"
            brackets = "{}"
            items = let(var, parsed, f"array({', '.join(field_exprs)})")
        case MapType():
            # These maps hold strings and their consumers use the last entry, so only non-strings need deduplicating.
            is_last = (
                f"array_position(reverse({var}.key), entry.key) = size({var}) - place"
            )
            filtered = f"filter({var}, (entry, place) -> startswith(coalesce(entry.value, '_'), '_') OR {is_last})"
            entry = f"{_to_json_string('entry.key')} || ':' || {_rebuild_json('entry.value', schema.valueType, depth + 1)}"
            entries = f"map_entries(from_json({value}, 'map<string,string>'))"
            brackets = "{}"
            items = let(var, entries, f"transform({filtered}, entry -> {entry})")
        case _:
            return leaf
    opening, closing = map(repr, brackets)
    return f"IF(startswith({value}, {opening}), concat({opening}, array_join({items}, ','), {closing}), {leaf})"


def _to_json_string(prefixed: str) -> str:
    return f"btrim(to_json(array(substr({prefixed}, 2))), '[]')"
