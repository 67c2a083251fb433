"""Similarity self-join on prefix postings, with length, positional and bitmap filters.

The join key is a token and a line-size bucket. Each posting probes its own bucket and is indexed in the
buckets that its length and position allow, so lines of very different sizes are never compared.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from varloom.execution import materialize_lookup_table
from varloom.functions import derive, aliased_columns
from varloom.llm.line_sketches import BITMAP_THRESHOLDS

# A posting's `role`: it probes for an earlier match, is indexed for later lines to match, or both.
PROBING, BOTH, INDEXED = range(3)

# A task sorts its postings twice, once for each side of the join.
_POSTINGS_PER_TASK = 200_000
_MAX_MATCH_LENGTH = 2**31 - 1
_ASKS, _ANSWERS = 1, 2


def join_prefixes(
    lines: DataFrame,
    num_postings: int,
    hot_tokens: DataFrame | None,
    threshold: Fraction,
) -> DataFrame:
    """Return candidate pairs of `earlier` and `later` (doc, line_no) keys, except where the later line `is_settled`.

    `lines` holds each line's key and sketch, and yields about `num_postings` postings. To mitigate skew, each of
    the `hot_tokens` is salted into `across` probe slices and `down` index slices, with one tile per combination.
    """
    postings = build_postings(
        derive(lines, role=f"if(is_settled, {INDEXED}, {BOTH})"), threshold
    )
    return find_candidate_pairs(
        postings if hot_tokens is None else _tile_hot_postings(postings, hot_tokens),
        threshold,
        num_postings,
    )


def build_postings(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix `token`. `reach` is the largest line size that can match from that position on."""
    num, denom = threshold.as_integer_ratio()
    exploded = lines.selectExpr("*", "posexplode(prefix) AS (position, token)")
    max_match_size = f"int(least({denom + num}L * (size - position) div {num} - size, {_MAX_MATCH_LENGTH}))"
    return derive(exploded, reach=max_match_size).drop("prefix")


def bitmap_filter_sql(threshold: Fraction) -> str:
    """Build the SQL bitmap filter for lines `a` and `b`. Hamming distance is a lower bound on differing tokens."""
    num, denom = threshold.as_integer_ratio()
    # Word 0 covers the bitmap words that either line lacks, and prunes most pairs on its own.
    xor_exprs = [
        f"if(least(a.size, b.size) > {cutoff}, a.{name} ^ b.{name}, 0L)"
        for name, cutoff in BITMAP_THRESHOLDS.items()
    ]
    distance = " + ".join(
        f"bit_count({bits})" for bits in [" ^ ".join(xor_exprs), *xor_exprs[1:]]
    )
    limit = f"{denom - num}L * (a.size + b.size)"
    return " AND ".join(
        f"{denom + num}L * ({n}) <= {limit}"
        for n in ("bit_count(a.bits0 ^ b.bits0)", distance)
    )


def candidate_filter_sql(threshold: Fraction) -> str:
    """Build the SQL predicate that two similar lines satisfy at their first shared token.

    The `reach` checks apply both the length filter and the positional filter.
    """
    return f"b.size <= a.reach AND a.size <= b.reach AND {bitmap_filter_sql(threshold)}"


def _tile_hot_postings(postings: DataFrame, hot_tokens: DataFrame) -> DataFrame:
    """Replicate hot-token postings across their row and column of tiles, salting the token for each tile."""
    salt = "xxhash64(doc, line_no)"
    return derive(
        postings.join(materialize_lookup_table(hot_tokens), "token", "left"),
        step=f"explode(sequence(0L, coalesce(across + if(role = {BOTH}, down, 0) - 1, 0)))",
        tile_row=f"if(step < across, step, pmod({salt}, across))",
        tile_column=f"if(step < across, pmod({salt}, down), step - across)",
        role=f"CASE WHEN across IS NULL THEN role WHEN step < across THEN {INDEXED} ELSE {PROBING} END",
        token="xxhash64(token, tile_row, tile_column)",
    ).select(*postings.columns)


def find_candidate_pairs(
    postings: DataFrame, threshold: Fraction, num_postings: int = 0
) -> DataFrame:
    """Return pairs that share a token and pass the filters, where the later line probes and the earlier is indexed."""
    num_partitions = max(
        num_postings // _POSTINGS_PER_TASK + 1,
        postings.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed = _bucket_by_token_and_size(postings, threshold).repartition(
        num_partitions, "cell"
    )

    def select_side(side_flag: int) -> DataFrame:
        # A nondeterministic filter is not pushed below the shuffle, so both sides reuse the same exchange.
        side_df = bucketed.where(f"tag & {side_flag} != 0 OR spark_partition_id() < 0")
        size_exprs = {
            "size": "shiftright(extent, 32)",
            "reach": f"extent & {_MAX_MATCH_LENGTH}",
        }
        return derive(
            side_df,
            **size_exprs,
            line_no="int(shiftright(tag, 4))",
            role="shiftright(tag, 2) & 3",
        )

    def can_match_sql(indexed: str, probe: str) -> str:
        precedes = f"{indexed}.doc < {probe}.doc OR {indexed}.doc = {probe}.doc AND {indexed}.line_no < {probe}.line_no"
        return f"({precedes}) AND {indexed}.role != {PROBING} AND {probe}.role != {INDEXED}"

    dedup_filter = (
        f"b.role = {INDEXED} OR (b.size, b.doc, b.line_no) < (a.size, a.doc, a.line_no)"
    )
    # A single CASE expression forces the filters to be evaluated in this order.
    pair_filter = f"CASE WHEN {candidate_filter_sql(threshold)} THEN ({dedup_filter}) AND ({can_match_sql('a', 'b')} OR {can_match_sql('b', 'a')}) END"
    pairs = (
        select_side(_ASKS)
        .alias("a")
        .join(select_side(_ANSWERS).alias("b").hint("merge"), "cell")
        .where(pair_filter)
    )
    line_keys = "struct(a.doc, a.line_no), struct(b.doc, b.line_no)"
    return pairs.select(
        *aliased_columns(earlier=f"least({line_keys})", later=f"greatest({line_keys})")
    )


def _bucket_by_token_and_size(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a bit-packed row for each `cell` (token and size bucket) that a posting probes or is indexed in.

    Two probing postings are joined in the larger one's bucket, so they need not be indexed in smaller buckets.
    """
    num, denom = threshold.as_integer_ratio()

    def bucket_sql(size_col: str) -> str:
        return f"int(log({max(1.5, (denom / num) ** 2)}D, greatest({size_col}, 1)))"

    exploded = derive(
        postings,
        home=bucket_sql("size"),
        lowest=f"if(role = {INDEXED}, home - 1, home)",
        highest=f"if(role != {INDEXED} AND reach < size, -1, {bucket_sql('reach')})",
        band="explode(sequence(lowest, greatest(highest, home)))",
        sides=f"if(role != {INDEXED} AND band = home, {_ASKS}, 0) + if(band <= highest, {_ANSWERS}, 0)",
    )
    packed_cols = aliased_columns(
        cell="xxhash64(token, band)",
        extent="shiftleft(bigint(size), 32) | reach",
        tag="shiftleft(bigint(line_no), 4) | shiftleft(role, 2) | sides",
    )
    return exploded.where("sides > 0").select(*packed_cols, "doc", *BITMAP_THRESHOLDS)
