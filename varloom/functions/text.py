"""SQL expressions for strict conversion of text fields. Malformed values become null instead of raising an error."""

UNSIGNED_INT_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_int(text: str, data_type: str = "bigint") -> str:
    """Parse 1 to 18 ASCII digits as the integer type `data_type`; null if malformed or out of range."""
    return f"CASE WHEN {matches(text, UNSIGNED_INT_PATTERN)} THEN try_cast({text} AS {data_type}) END"


def parse_int_list(text: str) -> str:
    """Parse a comma-separated list of unsigned integers, with null for invalid entries."""
    return f"transform(split({text}, ','), item -> {parse_int('item', 'int')})"


def parse_float(text: str) -> str:
    """Parse a finite decimal number; '.', 'NaN' and 'Infinity' become null."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {matches(text, DECIMAL_PATTERN)} AND abs({value}) < double('inf') THEN {value} END"


def null_if_in(text: str, *placeholders: str) -> str:
    """Replace a format's missing-value placeholders with null."""
    literals = ", ".join(f"'{placeholder}'" for placeholder in placeholders)
    return f"CASE WHEN {text} NOT IN ({literals}) THEN {text} END"


def format_nullable(value: str, placeholder: str) -> str:
    """Cast a value to string, replacing null with a placeholder."""
    return f"coalesce(cast({value} AS string), '{placeholder}')"


def join_array(values: str, separator: str = ",") -> str:
    """Join an array into a string, with a dot for each null element."""
    return f"array_join(cast({values} AS array<string>), '{separator}', '.')"


def tab_fields(line: str) -> str:
    return rf"split({line}, '\t')"


def tab_field(line: str, index: int) -> str:
    """Extract the field at a 1-based index without splitting the whole line; the last field if out of range."""
    return rf"substring_index(substring_index({line}, '\t', {index}), '\t', -1)"


def tab_field_count(line: str) -> str:
    return rf"(octet_length({line}) - octet_length(replace({line}, '\t')) + 1)"


def is_blank(line: str) -> str:
    return matches(line, r"\s*")


def id_attribute(attributes: str) -> str:
    """Extract the raw value of the first `ID=` entry in `;`-separated attributes; null if there is none."""
    return f"substr(get(filter(split({attributes}, ';'), entry -> startswith(entry, 'ID=')), 0), 4)"


def percent_decode(text: str) -> str:
    """Decode %XX escapes as UTF-8. Unlike URL decoding, this treats '+' and a bare '%' as literals."""
    escaped = (
        f"replace(regexp_replace({text}, '%(?![0-9A-Fa-f]{{2}})', '%25'), '+', '%2B')"
    )
    return f"CASE WHEN contains({text}, '%') THEN url_decode({escaped}) ELSE {text} END"


def concat_in_order(sort_key: str, text: str) -> str:
    """Build an aggregate expression that concatenates a group's strings in ascending `sort_key` order."""
    return f"array_join(sort_array(collect_list(struct({sort_key} AS place, {text} AS piece))).piece, '')"
