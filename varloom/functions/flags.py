"""SQL predicates on the `flag` column of alignments."""

# SAM flag bits.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST = 64
SECOND = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def has(mask: int, flag: str = "flag") -> str:
    """Check whether all bits in `mask` are set."""
    return f"({flag} & {mask} = {mask})"


def has_none(mask: int, flag: str = "flag") -> str:
    """Check whether all bits in `mask` are unset."""
    return f"({flag} & {mask} = 0)"


def with_bit(flag: str, bit: int, condition: str) -> str:
    """Return `flag` with `bit` set if `condition` is true and cleared otherwise."""
    return f"(({flag} & ~{bit}) | if({condition}, {bit}, 0))"


IS_PRIMARY = has_none(SECONDARY | SUPPLEMENTARY)
IS_MAPPED = f"({has_none(UNMAPPED)} AND chrom IS NOT NULL AND pos IS NOT NULL AND cigar IS NOT NULL)"
IS_REVERSE = has(REVERSE)
