"""String helpers for error message redaction, small lookups and name lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

QUERY_STRING = r'\?[^ \n"]*'
CREDENTIAL_PARAMETER = (
    r"(?i)(?<=[?&])(?:api_?key|access_token|key|secret|token)=[^&]*&?"
)


def strip_query_strings(text: str) -> Column:
    """Remove all URL query strings from `text`, since they may contain credentials."""
    return expr(f"regexp_replace({text}, r'{QUERY_STRING}', '')")


def map_lookup(mapping: Mapping[str, str | int], key: str) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    entries = ", ".join(f"{name!r}, {value!r}" for name, value in mapping.items())
    return expr(f"try_element_at(map({entries}), {key})")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
