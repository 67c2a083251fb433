"""Line-level near-duplicate removal using an exact set-similarity join.

Each line is treated as a set of words. With words in a global order, rarest first, two similar lines
must share a prefix token. Lines are joined on those tokens and pruned with the length and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), and the bitmap
filter of Sandes et al., "Bitmap Filter" (2020). Remaining candidates are verified on the actual words.

One earlier match is enough to mark a line as a duplicate. Exact duplicates are resolved by an aggregation,
and dense clusters of near duplicates by a semi-join that stops at the first verified match among the
cluster's earliest lines (its leaders). Resolved lines stay in the index but no longer probe it, so only
unresolved lines drive the full join. All steps, including token ordering (`line_sketches`) and the full
join (`prefix_join`), use only built-in functions.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, ltrim, struct

from varloom.execution import (
    can_broadcast,
    checkpoint,
    checkpoint_with_metrics,
    join_groups,
    materialize_lookup_table,
    releasing_shuffles,
    save_with_metrics,
    total_bytes,
    union_all,
)
from varloom.functions import bind, derive, aliased_columns
from varloom.llm.line_sketches import (
    BITMAP_THRESHOLDS,
    SKETCH_COLUMNS,
    hash_words,
    rank_counters,
    split_words,
    with_sketch,
)
from varloom.llm.prefix_join import (
    bitmap_filter_sql,
    join_prefixes,
    candidate_filter_sql,
    build_postings,
)
from varloom.storage import resolve_output_folder, scratch_folder

_POSITION_COLUMNS = ["doc", "line_no"]
_LINE_COLUMNS = [*_POSITION_COLUMNS, "digest"]
_SPLIT_LINES_SQL = r"split(text, '\n')"
_MAX_ID_SENTINEL = 2**63 - 1
# A single numeric key can be aggregated without a sort. If rounding picks a later duplicate as the first
# occurrence, the joins still find the earlier ones.
_APPROX_ORDER_SQL = "double(doc) - 1 / (line_no + 1)"
# Dense clusters and hot tokens are detected on a 1-in-N sample of lines. This only affects which join finds a match.
_SAMPLE_MODULUS = 8
_IS_SAMPLED_SQL = f"pmod(digest, {_SAMPLE_MODULUS}) = 0"
# Number of earliest lines per cluster to compare against. Spark applies top-k limits of up to 1,000 on the map side.
_MAX_LEADERS = 1000


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, slice_rows: int = 16_384
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from `docs`.

    Returns one row per input row: doc_id, the remaining `text`, the original `n_lines`, and the
    0-based `removed_lines`.

    Text is split on line feeds. A line's tokens are its distinct lowercased words, split on ASCII
    whitespace. A line is removed if its Jaccard similarity with any earlier line, removed or not, is
    at least `threshold`. Lines are ordered by document id (nulls last), then by line number. Blank
    lines are always kept, and null text counts as one blank line.

    Rows that share an id are treated as versions of one document: lines with the same line number do
    not remove each other, so duplicate rows get identical results. Other columns are ignored, and empty
    input returns no rows. Lines that share a prefix token are joined in slices of `slice_rows`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(10_000)
    # Splitting repairs invalid UTF-8, so only texts that are returned whole need a separate repair.
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    texts = derive(texts, doc=f"coalesce(doc_id, {_MAX_ID_SENTINEL})")
    with releasing_shuffles(docs.sparkSession):
        sketches, num_postings = _sketch_lines(texts, similarity)
        originals = sketches.where("NOT is_copy")
        hot_tokens = checkpoint(_find_hot_tokens(originals, similarity, slice_rows))
        leader_matches = checkpoint(
            _find_leader_matches(
                originals, hot_tokens.where("is_dense"), texts, similarity
            )
        )
        pairs = _find_prefix_candidates(
            originals,
            num_postings,
            leader_matches,
            hot_tokens.where("slices > 1"),
            similarity,
            slice_rows,
        )
        prefix_matches = _verify_candidates(pairs, texts, similarity)
    return _remove_lines(
        texts,
        union_all(
            sketches.where("is_copy").select(*_LINE_COLUMNS),
            leader_matches,
            prefix_matches,
        ),
    )


def _word_set_sql(line_sql: str) -> str:
    return f"array_except({split_words(line_sql)}, array(''))"


def _sketch_lines(texts: DataFrame, similarity: Fraction) -> tuple[DataFrame, int]:
    """Return one persisted row per non-blank line (sketched unless `is_copy`) and the total prefix token count."""
    lines = texts.selectExpr(
        "doc", f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, line)"
    )
    lines = lines.where(ltrim("line", lit(" \t\v\f\r")) != "")
    lines = derive(lines, digest="xxhash64(line)", second_digest="xxhash64(1, line)")
    lines = derive(lines, hashes=hash_words(split_words("line"))).drop("line")
    # Splitting is the most expensive step, so materialize the word hashes for the three passes that read them.
    with scratch_folder(texts.sparkSession) as folder:
        lines.write.option("parquet.enable.dictionary", False).parquet(
            f"{folder}/words"
        )
        return _sketch_words(
            texts.sparkSession.read.schema(lines.schema).parquet(f"{folder}/words"),
            similarity,
        )


def _sketch_words(lines: DataFrame, similarity: Fraction) -> tuple[DataFrame, int]:
    digest_groups = lines.groupBy("digest", "second_digest")
    first_position_sql = f"struct(min_by(doc, {_APPROX_ORDER_SQL}) AS doc, min_by(line_no, {_APPROX_ORDER_SQL}) AS line_no)"
    digest_groups = digest_groups.agg(
        *aliased_columns(first=first_position_sql, group_size="count(1)")
    )
    duplicate_groups, metrics = checkpoint_with_metrics(
        digest_groups.where("group_size > 1"), size="64 * count(1)"
    )

    def with_first_occurrence(df: DataFrame) -> DataFrame:
        return join_groups(
            df,
            duplicate_groups,
            ["digest", "second_digest"],
            "doc, line_no",
            metrics["size"],
            "left",
        )

    is_copy_sql = "coalesce(first < struct(doc, line_no), false)"
    hashes_sql = "hashes"
    rank_masks = rank_counters(lines)
    # Skip sketching exact duplicates, unless flagging them first would shuffle all word hashes.
    if flag_duplicates_first := can_broadcast(lines.sparkSession, metrics["size"]):
        lines = with_first_occurrence(lines)
        hashes_sql = f"if({is_copy_sql}, array(), {hashes_sql})"
    sketches = with_sketch(lines, hashes_sql, rank_masks, similarity).drop("hashes")
    sketches = sketches if flag_duplicates_first else with_first_occurrence(sketches)
    sketches, write_metrics = save_with_metrics(
        sketches.select(
            *_LINE_COLUMNS, *aliased_columns(is_copy=is_copy_sql), *SKETCH_COLUMNS
        ),
        resolve_output_folder(lines.sparkSession, None, "line-sketches"),
        postings="coalesce(sum(size(prefix)), 0)",
    )
    return sketches, write_metrics["postings"]


def _are_similar_sql(left: str, right: str, similarity: Fraction) -> str:
    """Build the exact Jaccard similarity predicate for two arrays of distinct words."""
    numerator = similarity.numerator
    denominator = similarity.denominator
    total_size = f"(size({left}) + size({right}))"
    return f"{total_size} > 0 AND {denominator}L * {total_size} >= {denominator + numerator}L * size(array_union({left}, {right}))"


def _find_hot_tokens(
    sketches: DataFrame, similarity: Fraction, slice_rows: int
) -> DataFrame:
    """Find prefix tokens that are skewed (need multiple `slices`) or have many similar lines (`is_dense`).

    Each sampled line is compared with one random other line that shares the token. Two hits imply that
    a line has about `2 * _SAMPLE_MODULUS` matches under that token.
    """
    sampled_postings = build_postings(sketches.where(_IS_SAMPLED_SQL), similarity)
    sketch_sql = f"struct(size, reach, {', '.join(BITMAP_THRESHOLDS)}) AS a"
    pairs = derive(
        sampled_postings.selectExpr(
            "token",
            sketch_sql,
            "hash(digest, token) AS draw",
            "spark_partition_id() div 256 AS source",
        ),
        b="lag(a) OVER (PARTITION BY token, source ORDER BY draw)",
    )
    counts = pairs.groupBy("token").agg(
        *aliased_columns(
            probed="count(1)",
            is_dense=f"count_if({candidate_filter_sql(similarity)}) > 1",
        )
    )
    return derive(
        counts, slices=f"ceil(probed * {_SAMPLE_MODULUS} / {slice_rows})"
    ).where("is_dense OR slices > 1")


def _find_leader_matches(
    sketches: DataFrame, dense_tokens: DataFrame, texts: DataFrame, similarity: Fraction
) -> DataFrame:
    """Cluster lines by their most frequent dense token and return those that match an earlier cluster leader."""
    members = (
        sketches.selectExpr("*", "explode(prefix) AS token")
        .join(materialize_lookup_table(dense_tokens), "token")
        .groupBy(*_POSITION_COLUMNS, "size", *BITMAP_THRESHOLDS)
        .agg(*aliased_columns(crowd="max(struct(probed, token, slices))"))
        .select(
            *_POSITION_COLUMNS,
            "size",
            *BITMAP_THRESHOLDS,
            "crowd.token",
            "crowd.slices",
        )
    )
    members = derive(
        _with_line_text(members, texts),
        digest="xxhash64(line)",
        words=_word_set_sql("line"),
    ).drop("line")
    members = checkpoint(members)
    ranked = derive(
        members, rank="row_number() OVER (PARTITION BY token ORDER BY doc, line_no)"
    )
    leaders = derive(
        ranked.where(f"rank <= {_MAX_LEADERS}"),
        slice="explode(sequence(0, slices - 1))",
    )
    join_condition = f"""a.token = b.token AND a.slice = b.slice AND (b.doc < a.doc OR b.doc = a.doc AND b.line_no < a.line_no)
        AND {bitmap_filter_sql(similarity)} AND {_are_similar_sql("a.words", "b.words", similarity)}"""
    salted_members = derive(members, slice="pmod(digest, slices)").alias("a")
    return salted_members.join(
        leaders.alias("b").hint("merge"), expr(join_condition), "left_semi"
    ).select(*_LINE_COLUMNS)


def _with_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `line` text for each (`doc`, `line_no`) position. Only referenced documents are split."""
    fields = [name for name in positions.columns if name != "doc"]
    positions_by_doc = materialize_lookup_table(
        positions.groupBy("doc").agg(collect_list(struct(*fields)).alias("wanted"))
    )
    lookup_sql = bind(
        "transform(wanted, own -> struct(own AS own, get(lines, own.line_no) AS line))",
        lines=_SPLIT_LINES_SQL,
    )
    return (
        texts.join(positions_by_doc, "doc")
        .selectExpr("doc", f"inline({lookup_sql})")
        .select("doc", "own.*", "line")
    )


def _find_prefix_candidates(
    sketches: DataFrame,
    num_postings: int,
    resolved: DataFrame,
    hot_tokens: DataFrame,
    similarity: Fraction,
    slice_rows: int,
) -> DataFrame:
    """Return candidate pairs of line positions. Unresolved lines probe an index of all lines, tiled for `hot_tokens`."""
    resolved_flags = materialize_lookup_table(
        resolved.selectExpr(*_LINE_COLUMNS, "true AS is_settled").distinct()
    )
    lines = derive(
        sketches.join(resolved_flags, _LINE_COLUMNS, "left"),
        is_settled="is_settled IS NOT NULL",
    )
    probes = lines.where(f"{_IS_SAMPLED_SQL} AND NOT is_settled").selectExpr(
        "explode(prefix) AS token"
    )
    probes = (
        probes.join(
            materialize_lookup_table(hot_tokens.select("token")), "token", "left_semi"
        )
        .groupBy("token")
        .count()
    )
    probe_slices_sql = f"coalesce(count, 0) * {_SAMPLE_MODULUS} div {slice_rows} + 1"
    hot_tokens = hot_tokens.join(probes, "token", "left").select(
        "token", *aliased_columns(across=probe_slices_sql, down="slices")
    )
    hot_tokens, metrics = checkpoint_with_metrics(
        hot_tokens, tiles="coalesce(sum(across * down), 0)"
    )
    num_tiles = metrics["tiles"]
    return join_prefixes(
        lines,
        num_postings + 2 * slice_rows * num_tiles,
        hot_tokens if num_tiles else None,
        similarity,
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the later line of each candidate pair whose exact Jaccard similarity meets the threshold."""
    pairs, metrics = checkpoint_with_metrics(pairs.distinct(), rows="count(1)")
    if not metrics["rows"]:
        return pairs.selectExpr("later.*", "0L AS digest")
    position_counts = (
        pairs.selectExpr("inline(array(earlier, later))")
        .groupBy(*_POSITION_COLUMNS)
        .agg(*aliased_columns(group_size="count(1)"))
    )
    lines = _with_line_text(position_counts, texts).selectExpr(
        "struct(doc, line_no) AS place", "group_size", "line"
    )
    lines, metrics = checkpoint_with_metrics(lines, size=total_bytes(lines))
    for side, other_side in (("earlier", "later"), ("later", "earlier")):
        side_lines = lines.selectExpr(
            f"place AS {side}", "group_size", f"line AS {side}_line"
        )
        pairs = join_groups(
            pairs, side_lines, [side], other_side, metrics["size"]
        ).drop("group_size")
    is_similar = bind(
        _are_similar_sql("x", "y", similarity),
        x=_word_set_sql("earlier_line"),
        y=_word_set_sql("later_line"),
    )
    return checkpoint(
        pairs.where(is_similar)
        .selectExpr("later.*", "xxhash64(later_line) AS digest")
        .distinct()
    )


def _remove_lines(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Rebuild the texts without `duplicates`. Texts are not shuffled if `duplicates` is small enough to broadcast."""
    # The digest distinguishes lines from rows that share a doc_id.
    line_key_sql = "shiftleft(bigint({}), 32) | shiftrightunsigned({}, 32)".format
    keys_by_doc = duplicates.groupBy("doc").agg(
        *aliased_columns(marks=f"collect_set({line_key_sql('line_no', 'digest')})")
    )
    matched_keys_sql = f"array_intersect(transform(lines, (line, i) -> {line_key_sql('i', 'xxhash64(line)')}), marks)"
    annotated_texts = derive(
        texts.join(materialize_lookup_table(keys_by_doc), "doc", "left"),
        lines=_SPLIT_LINES_SQL,
        removed_lines=f"if(marks IS NULL, array(), transform({matched_keys_sql}, m -> int(shiftright(m, 32))))",
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), i -> lines[i])"
    return annotated_texts.select(
        "doc_id",
        *aliased_columns(
            text=rf"if(marks IS NULL, make_valid_utf8(text), array_join({remaining_lines_sql}, '\n'))"
        ),
        *aliased_columns(n_lines="bigint(size(lines))"),
        "removed_lines",
    )
