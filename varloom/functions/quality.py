"""SQL expressions for Phred+33 encoded base qualities."""

from varloom.functions.sequence import count_chars

PHRED_OFFSET = 33


def low_quality_pattern(threshold: int) -> str:
    """Return the regex character range matching quality scores below `threshold`."""
    return rf"\x00-\x{PHRED_OFFSET + threshold - 1:02x}"


def count_below(quals: str, threshold: int) -> str:
    return count_chars(quals, low_quality_pattern(threshold))


def count_at_least(quals: str, threshold: int) -> str:
    return f"(length({quals}) - {count_below(quals, threshold)})"


def leading_below(quals: str, threshold: int) -> str:
    """Count the consecutive leading bases with quality below `threshold`."""
    return (
        rf"length(regexp_extract({quals}, r'\A[{low_quality_pattern(threshold)}]*', 0))"
    )


def trailing_below(quals: str, threshold: int) -> str:
    """Count the consecutive trailing bases with quality below `threshold`."""
    has_low_quality_tail = f"ascii(right({quals}, 1)) < {PHRED_OFFSET + threshold}"
    return f"if({has_low_quality_tail}, {leading_below(f'reverse({quals})', threshold)}, 0)"
