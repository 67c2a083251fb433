"""SQL expressions for the VCF INFO and FILTER fields, stored as semicolon-delimited strings."""

import re
from collections.abc import Iterable

from varloom.functions.text import parse_float

NON_FAILING_FILTERS = ("PASS", ".", "")


def _entry_pattern(key: str) -> str:
    if not re.fullmatch(r"[\w.]+", key):
        raise ValueError(f"{key!r} is not an INFO key")
    return rf"r';{re.escape(key)}(?:=([^;]*))?;'"


def has_info(key: str, info: str = "info") -> str:
    return f"(concat(';', {info}, ';') RLIKE {_entry_pattern(key)})"


def info_text(key: str, info: str = "info") -> str:
    """Extract the value of the first entry for `key`, or an empty string if it is absent or a flag."""
    return f"regexp_extract(concat(';', {info}, ';'), {_entry_pattern(key)}, 1)"


def info_number(key: str, info: str = "info") -> str:
    """Parse the value of the first entry for `key`, returning null unless it is a finite number."""
    return parse_float(info_text(key, info))


def info_numbers(keys: Iterable[str], info: str = "info") -> str:
    """Return an array with the `info_number` of each key, scanning INFO only once per key."""
    raw_values = ", ".join(info_text(key, info) for key in keys)
    return f"transform(cast(array({raw_values}) AS array<string>), text -> {parse_float('text')})"


def info_entries(**values: str) -> str:
    """Build an INFO string from `KEY="SQL expression"` pairs, omitting null values."""
    entries = ", ".join(f"concat('{key}=', {value})" for key, value in values.items())
    return f"concat_ws(';', {entries})"


def with_info(key: str, value: str, info: str = "info") -> str:
    """Remove existing INFO entries for `key` and append the new value unless it is null."""
    other_entries = f"filter(split({info}, ';'), entry -> substring_index(entry, '=', 1) NOT IN ('{key}', '.', ''))"
    return f"nullif(concat_ws(';', {other_entries}, concat('{key}=', {value})), '')"


def parse_filter_labels(filters: str = "filters") -> str:
    """Parse FILTER into an array of failed filter labels."""
    return (
        f"array_except(split(coalesce({filters}, ''), ';'), array{NON_FAILING_FILTERS})"
    )


def is_pass_or_unfiltered(filters: str = "filters") -> str:
    """Check whether a record passed all filters or was never filtered."""
    return f"(size({parse_filter_labels(filters)}) = 0)"


def add_filter_labels(
    labels: str, otherwise: str = "'PASS'", filters: str = "filters"
) -> str:
    """Add the non-null `labels` to FILTER, deduplicated and sorted. Return `otherwise` if the result is empty."""
    joined = f"array_join(sort_array(array_union({parse_filter_labels(filters)}, {labels})), ';')"
    return f"coalesce(nullif({joined}, ''), {otherwise})"
