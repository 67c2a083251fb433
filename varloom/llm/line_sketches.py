"""Line sketches for the set-similarity join: word count, prefix of rarest words and a bitmap of all words.

Word frequencies are tracked in a fixed number of hashed counters. Collisions overestimate frequencies
but never lose a match: any token order is correct as long as all lines use the same one.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame

from varloom.execution import checkpoint
from varloom.functions import aliased_columns

# Each 64-bit bitmap word is populated only if the line's token count exceeds its threshold. Each token
# flips one bit of the first word, and the same bit of at most one other word.
BITMAP_THRESHOLDS = {"bits0": 0, "bits1": 64, "bits2": 144, "bits3": 224}
SKETCH_COLUMNS = ["size", "prefix", *BITMAP_THRESHOLDS]

# The counter rank lookup table takes 1 MB, regardless of corpus size.
_COUNTER_BITS = 18
_COUNTER_INDEX_SQL = f"shiftrightunsigned(h, {64 - _COUNTER_BITS})"


def split_words(line_sql: str) -> str:
    """Build SQL that splits a line into lowercased words, avoiding the regex engine. Adjacent spaces yield empty strings."""
    normalized_sql = line_sql
    whitespace_chars = [f"chr({code})" for code in b"\t\n\v\f\r"]
    for char in whitespace_chars:
        normalized_sql = f"replace({normalized_sql}, {char}, ' ')"
    needs_normalization = " OR ".join(
        f"contains({line_sql}, {char})" for char in whitespace_chars
    )
    return f"split(lower(if({needs_normalization}, {normalized_sql}, {line_sql})), ' ')"


def hash_words(words_sql: str) -> str:
    """Build SQL for the 64-bit hash of each distinct non-empty word, in order of first occurrence."""
    return f"array_except(transform({words_sql}, word -> xxhash64(word)), array(xxhash64('')))"


def rank_counters(lines: DataFrame) -> Column:
    """Return one XOR mask per counter that makes the upper 32 bits of a hash sort by the counter's rank.

    Counters are ranked by ascending frequency over the `hashes` of all lines.
    """
    word_hashes = lines.selectExpr("explode(hashes) AS h")
    max_counter = (1 << _COUNTER_BITS) - 1
    counters = word_hashes.select(*aliased_columns(counter=_COUNTER_INDEX_SQL)).union(
        lines.sparkSession.range(max_counter + 1)
    )
    by_rank = f"sort_array(collect_list(shiftleft(count, {_COUNTER_BITS}) | counter))"
    by_counter = f"transform({by_rank}, (entry, rank) -> shiftleft(entry & {max_counter}, {_COUNTER_BITS}) | rank)"
    # Also flip the sign bit so that rank 0 sorts first among the signed tokens.
    mask_sql = f"shiftleft(int(entry & {max_counter}) ^ counter, {32 - _COUNTER_BITS}) ^ shiftleft(1, 31)"
    mask_table_sql = (
        f"transform(sort_array({by_counter}), (entry, counter) -> {mask_sql}) AS flips"
    )
    return checkpoint(
        counters.groupBy("counter").count().selectExpr(mask_table_sql)
    ).scalar()


def with_sketch(
    lines: DataFrame, hashes_sql: str, rank_masks: Column, similarity: Fraction
) -> DataFrame:
    """Add `SKETCH_COLUMNS` computed from `hashes_sql`. Any two lines that meet `similarity` share a prefix token.

    A token is 32 bits: the rank of the word's counter (see `rank_counters`), followed by as many further hash
    bits as fit. Words with colliding tokens remain separate entries, so collisions can only add candidates.
    """
    numerator, denominator = similarity.as_integer_ratio()
    # Spark sorts an array without boxing only if its element type is non-nullable.
    tokens_sql = f"sort_array(transform({hashes_sql}, h -> coalesce(int(shiftright(h, 32)) ^ to_rank[{_COUNTER_INDEX_SQL}], 0)))"
    ranked = lines.withColumn("to_rank", rank_masks).select(
        *lines.columns, *aliased_columns(tokens=tokens_sql)
    )
    prefix_sql = f"slice(tokens, 1, int(size(tokens) * {denominator - numerator}L div {denominator} + 1))"
    bitmap_columns = {
        name: _bitmap_word(word, size_threshold)
        for word, (name, size_threshold) in enumerate(BITMAP_THRESHOLDS.items())
    }
    return ranked.select(
        *lines.columns,
        *aliased_columns(size="size(tokens)", prefix=prefix_sql, **bitmap_columns),
    )


def _bitmap_word(word: int, size_threshold: int) -> str:
    flip_bit_sql = "bits ^ shiftleft(1L, t)"
    if word:
        flip_bit_sql = f"if(t & {64 * (len(BITMAP_THRESHOLDS) - 1)} = {64 * word}, {flip_bit_sql}, bits)"
    return f"if(size(tokens) > {size_threshold}, aggregate(tokens, 0L, (bits, t) -> {flip_bit_sql}), 0L)"
