"""Mate fixing, cleanup and coordinate sorting of alignments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    first,
    lead,
    row_number,
    struct,
    when,
)

from varloom.functions import derive, flags, aliased_columns, only_if
from varloom.functions.cigar import (
    ALIGNED_BLOCKS,
    END_POS,
    OPERATIONS,
    total_operation_length,
)
from varloom.functions.flags import IS_MAPPED, IS_PRIMARY, IS_REVERSE, has, with_bit
from varloom.functions.vectorized import quality_sum
from varloom.operators.genome import Genome, contig_order
from varloom.operators.intervals import restrict_to_intervals
from varloom.operators.ordering import with_rank
from varloom.schemas import ALIGNMENTS_SCHEMA, column_names

COLUMNS = column_names(ALIGNMENTS_SCHEMA)
TEMPLATE_KEYS = ["sample_name", "read_name"]

BLOCK_SPAN = ("block_start", "block_start + block_size")


def tag_value(tag: str) -> str:
    """Return SQL for the string value of a tag given as 'TAG:TYPE'; the value is null if the tag is absent."""
    return f"substr(get(filter(aux_tags, tag -> startswith(tag, '{tag}:')), 0), {len(tag) + 2})"


def with_tags(tags: Mapping[str, str]) -> str:
    """Return SQL that upserts `{"TAG:TYPE": "SQL expression"}` into `aux_tags`; a null value removes the tag."""
    tag_prefixes = ", ".join(f"'{tag[:3]}'" for tag in tags)
    new_tags = ", ".join(f"concat('{tag}:', {value})" for tag, value in tags.items())
    unchanged_tags = f"filter(coalesce(aux_tags, array()), tag -> left(tag, 3) NOT IN ({tag_prefixes}))"
    return f"concat({unchanged_tags}, array_compact(array({new_tags})))"


def explode_aligned_blocks(
    mapped_alignments: DataFrame, *select_exprs: str
) -> DataFrame:
    """Explode alignments into one row per aligned block, with the columns or SQL expressions in `select_exprs`."""
    return mapped_alignments.selectExpr(*select_exprs, f"inline({ALIGNED_BLOCKS})")


def with_mate(
    alignments: DataFrame,
    template_keys: Sequence[str] = TEMPLATE_KEYS,
    **extra_fields: Column,
) -> DataFrame:
    """Add a `mate` struct to each primary alignment, describing the other primary alignment in its template.

    Each non-primary alignment gets its own window partition, so heavily multi-mapped reads do not cause skew.
    """
    alignment_struct = struct(
        "flag",
        "chrom",
        "pos",
        *aliased_columns(
            cigar=f"if({IS_MAPPED}, cigar, NULL)", mapq=f"if({IS_MAPPED}, mapq, NULL)"
        ),
        *(column.alias(name) for name, column in extra_fields.items()),
    )
    template_window = Window.partitionBy(
        *template_keys, expr(f"if({IS_PRIMARY}, NULL, aln_id)")
    ).orderBy("aln_id")
    is_first = row_number().over(template_window) == 1
    mate = when(is_first, lead("own").over(template_window)).otherwise(
        first("own").over(template_window)
    )
    return alignments.withColumn("own", alignment_struct).withColumn("mate", mate)


def add_mate_tags(alignments: DataFrame) -> DataFrame:
    """Add the mapped mate's CIGAR and MAPQ to primary alignments, as columns and as the MC and MQ tags."""
    tags = with_tags({"MC:Z": "mate.cigar", "MQ:i": "mate.mapq"})
    tagged = derive(
        with_mate(alignments),
        mate_cigar="mate.cigar",
        mate_mapq="mate.mapq",
        aux_tags=tags,
    )
    return tagged.drop("own", "mate")


def fix_mates(
    alignments: DataFrame,
    template_keys: Sequence[str] = TEMPLATE_KEYS,
    score: str | None = None,
) -> DataFrame:
    """Recompute mate position, mate flags and signed insert size from the mate's alignment.

    The mate's score, CIGAR and mapping quality are added as columns and as the ms, MC and MQ tags.
    Input already partitioned by `template_keys` avoids another shuffle if `score` names a column with the
    precomputed `quality_sum`. This is needed because Spark loses partitioning information across a Python UDF.
    """
    five_prime_pos = expr(
        f"CASE WHEN {IS_MAPPED} THEN if({IS_REVERSE}, {END_POS} + 1, pos) END"
    )
    insert_size = "if(mate.chrom = chrom, mate.anchor - own.anchor, NULL)"
    flag = with_bit("flag", flags.MATE_UNMAPPED, has(flags.UNMAPPED, "mate.flag"))
    flag = with_bit(flag, flags.MATE_REVERSE, has(flags.REVERSE, "mate.flag"))
    flag = with_bit(
        flag,
        flags.PROPER_PAIR,
        f"{has(flags.PROPER_PAIR)} AND {insert_size} IS NOT NULL",
    )
    column_updates = {
        "flag": flag,
        "mate_chrom": "mate.chrom",
        "mate_pos": "mate.pos",
        "tlen": f"coalesce({insert_size}, 0)",
    }
    return derive(
        with_mate(
            alignments,
            template_keys,
            anchor=five_prime_pos,
            score=col(score) if score else quality_sum("quals"),
        ),
        **{
            name: f"if(mate IS NULL, {name}, {value})"
            for name, value in column_updates.items()
        },
        aux_tags=with_tags(
            {"MC:Z": "mate.cigar", "MQ:i": "mate.mapq", "ms:i": "mate.score"}
        ),
        mate_score="mate.score",
        mate_cigar="mate.cigar",
        mate_mapq="mate.mapq",
    ).drop("own", "mate")


def clean_alignments(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Soft-clip bases past the contig end, set MAPQ to 0 for unmapped reads, and add a `was_changed` column."""
    last_block_in_contig = f"try_element_at(filter({ALIGNED_BLOCKS}, block -> block.block_start < contig_length), -1)"
    clipped_cigar = f"""concat_ws('',
        slice({OPERATIONS}, 1, last.op_index),
        concat(kept, right({OPERATIONS}[last.op_index], 1)),
        concat(nullif({total_operation_length("MIS=X")} - last.read_offset - kept, 0), 'S'),
        regexp_extract(cigar, '[0-9]+H$', 0))"""
    return derive(
        genome.with_contig(alignments),
        last=only_if(
            f"{IS_MAPPED} AND {END_POS} > contig_length", last_block_in_contig
        ),
        kept="least(last.block_size, contig_length - last.block_start)",
        new_cigar=f"if(last IS NULL, cigar, {clipped_cigar})",
        new_mapq=f"if({has(flags.UNMAPPED)}, 0, mapq)",
        was_changed="new_mapq != mapq OR NOT new_cigar <=> cigar",
        cigar="new_cigar",
        mapq="new_mapq",
    ).select(*alignments.columns, "was_changed")


def coordinate_order() -> list[Column | str]:
    """Return sort keys: contig, position, forward strand first, unplaced reads last. Requires `Genome.with_contig`."""
    return [*contig_order(), asc_nulls_last("pos"), expr(IS_REVERSE), "aln_id"]


def rank_by_coordinate(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Add `sort_rank`, each alignment's 1-based rank in coordinate order within its sample."""
    ranked = with_rank(
        genome.with_contig(alignments), "sort_rank", coordinate_order(), ["sample_name"]
    )
    return ranked.select(*alignments.columns, "sort_rank")


def filter_overlapping_alignments(
    alignments: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the mapped alignments that overlap `intervals`, with their `end_pos` and `overlap_bases`."""
    spans = alignments.where(IS_MAPPED).select(
        "aln_id", "sample_name", "chrom", "pos", *aliased_columns(end_pos=END_POS)
    )
    return restrict_to_intervals(spans, intervals, ("pos - 1", "end_pos"))
