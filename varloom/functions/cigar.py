"""SQL expressions on the `pos` and `cigar` columns of alignments.

M, = and X consume both read and reference, I and S only the read, D and N only the reference, H and P neither.
"""

from varloom.functions.flags import IS_REVERSE
from varloom.functions.text import matches

# Fast path: most alignments are a single M operation, so there is no operation list to iterate over.
_IS_SINGLE_MATCH = matches("cigar", "[1-9][0-9]*M")
_SINGLE_MATCH_LENGTH = "cast(substring_index(cigar, 'M', 1) AS int)"


def operation_lengths(operations: str, cigar: str = "cigar") -> str:
    """Return the lengths of the CIGAR operations of the given types."""
    return (
        f"cast(regexp_extract_all({cigar}, '([0-9]+)[{operations}]') AS array<bigint>)"
    )


def total_operation_length(operations: str, cigar: str = "cigar") -> str:
    """Return the total length of the CIGAR operations of the given types."""
    return f"aggregate({operation_lengths(operations, cigar)}, 0L, (total, size) -> total + size)"


END_POS = f"(pos - 1 + CASE WHEN {_IS_SINGLE_MATCH} THEN {_SINGLE_MATCH_LENGTH} ELSE {total_operation_length('MDN=X')} END)"

LEADING_CLIPS = total_operation_length(
    "SH", "regexp_extract(cigar, '^([0-9]+[SH])*', 0)"
)
TRAILING_CLIPS = total_operation_length(
    "SH", "regexp_extract(cigar, '([0-9]+[SH])*$', 0)"
)

# Reference position of the read's 5' end, including clipped bases.
UNCLIPPED_FIVE_PRIME = f"""CASE
    WHEN {_IS_SINGLE_MATCH} THEN if({IS_REVERSE}, pos - 1 + {_SINGLE_MATCH_LENGTH}, pos)
    WHEN {IS_REVERSE} THEN {END_POS} + {TRAILING_CLIPS}
    ELSE pos - {LEADING_CLIPS} END"""

OPERATIONS = "regexp_extract_all(cigar, '[0-9]+[^0-9]', 0)"

# Gapless aligned blocks. Each has its 0-based start in the reference and in the read, its length,
# its CIGAR operation index, and the length of any insertion or deletion immediately after it.
_BLOCK_SCHEMA = "struct<block_start bigint, read_offset int, block_size int, op_index int, inserted int, deleted int>"
_PARSED_OPERATIONS = f"""transform({OPERATIONS}, (text, place) -> struct(
    substr(text, -1) AS kind, cast(substr(text, 1, length(text) - 1) AS int) AS size, place AS place))"""
ALIGNED_BLOCKS = f"""CASE WHEN {_IS_SINGLE_MATCH} THEN array(cast(struct(pos - 1, 0, {_SINGLE_MATCH_LENGTH}, 0, 0, 0) AS {_BLOCK_SCHEMA}))
    ELSE aggregate(
        {_PARSED_OPERATIONS},
        struct(pos - 1 AS on_genome, 0 AS in_read, cast(array() AS array<{_BLOCK_SCHEMA}>) AS blocks),
        (walk, op) -> struct(
            walk.on_genome + if(op.kind IN ('M', '=', 'X', 'D', 'N'), op.size, 0) AS on_genome,
            walk.in_read + if(op.kind IN ('M', '=', 'X', 'I', 'S'), op.size, 0) AS in_read,
            CASE
                WHEN op.kind IN ('M', '=', 'X') AND op.size > 0 THEN concat(walk.blocks,
                    array(cast(struct(walk.on_genome, walk.in_read, op.size, op.place, 0, 0) AS {_BLOCK_SCHEMA})))
                WHEN op.kind IN ('I', 'D') THEN transform(walk.blocks, b -> if(b.op_index + 1 < op.place, b,
                    cast(struct(b.block_start, b.read_offset, b.block_size, b.op_index,
                        if(op.kind = 'I', op.size, 0), if(op.kind = 'D', op.size, 0)) AS {_BLOCK_SCHEMA})))
                ELSE walk.blocks END AS blocks),
        walk -> walk.blocks) END"""
