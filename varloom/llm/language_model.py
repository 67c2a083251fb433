"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

All n-grams in the training texts are counted, without pruning. Words are counted first, and frequent
words get small ids. The highest-order n-grams are then counted from the texts, and each lower order
is derived from the one above it. Each order is stored as a table of sorted hash arrays, with one row
per n-gram holding its count and statistics on its successor words. Scoring memory-maps these
tables and needs no shuffle, unless the model is too large to map.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varloom.execution import (
    repartition_for_compute,
    releasing_shuffles,
    save,
    union_all,
)
from varloom.functions import aliased_columns
from varloom.llm.gram_counts import (
    BLOCK_DDL,
    Counts,
    Sharding,
    downcast,
    aggregate_counts,
    unpack_blocks,
)
from varloom.llm.hash_arrays import (
    HashArrays,
    LocalFolder,
    serialize_shard,
    write_shards,
)
from varloom.llm.routed_lookups import (
    REQUEST_SCHEMA,
    LookupResponses,
    resolve_requests,
    build_requests,
)
from varloom.llm.rows import with_struct_fields
from varloom.llm.texts import (
    CHUNK_BYTES,
    TextFunction,
    factorize,
    hash_columns,
    hash_strings,
    map_texts,
    split_words,
    make_struct_array,
    sanitized_text_column,
)
from varloom.storage import Folder, resolve_output_folder, scratch_folder

# Word ids. Unknown words appear in no table, and the start symbol pads the context of a text's first words.
_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
# Per-shard count statistics: the sum, the number of nonzero counts, and the counts of counts for 1, 2, 3 and 4.
_COUNT_STAT_NAMES = ("total", "distinct", "ones", "twos", "threes", "fours")
_SHARD_SCHEMA = "table long, shard long, content binary, tally array<long>"
# Used when an order's discounts cannot be estimated from its counts of counts, e.g. in a tiny corpus.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORE_SCHEMA = "struct<n_tokens long, n_known long, base_score double, score double, perplexity double>"
# Routed lookups are several times larger than their texts, so each wave's text size is the model size divided by this.
_WAVES_PER_MODEL = 12
_LEAST_WAVE_BYTES = 32 * CHUNK_BYTES


@dataclass(frozen=True)
class Vocabulary:
    """A persisted table of token counts and ids, with the total and distinct number of tokens."""

    folder: str
    shard_bits: int
    tokens: int
    size: int


@dataclass(frozen=True)
class LanguageModel:
    """Persisted n-gram tables, with count statistics for each order starting at 1."""

    vocabulary: Vocabulary
    folder: str
    shard_bits: int
    tallies: list[dict[str, int]]

    @property
    def columns(self) -> dict[int, int]:
        """The number of count columns for each order. The highest order has no successor statistics."""
        return {
            width: 1 if width == len(self.tallies) else 5
            for width in range(1, len(self.tallies) + 1)
        }

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "LanguageModel":
        fields = Folder(spark, folder).read_json("model.json")
        return LanguageModel(
            **fields | {"vocabulary": Vocabulary(**fields["vocabulary"])}
        )


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = 1 << 20,
) -> LanguageModel:
    """Train a model on all texts and write it to `folder`, by default a new directory under the shared folder.

    Texts are tokenized into ASCII-lowercased words followed by one end token. Null and empty texts
    have only the end token, and duplicate rows are counted each time they occur. With an empty corpus,
    every token is unknown and has probability 1. Each shard holds at most about `shard_tokens`
    n-grams per order, which bounds task memory.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder, "language-model")
    texts = docs.select(sanitized_text_column().alias("text"))
    # Executors cache fetched tables by folder name, so the name must be unique to each model.
    model_id = uuid.uuid4().hex[:12]
    with releasing_shuffles(spark):
        vocabulary = _count_words(texts, f"{folder}/words-{model_id}", shard_tokens)
        shard_bits = _shard_bits(spark, vocabulary.tokens // shard_tokens)
        count_stats = _count_ngrams(
            texts, vocabulary, order, shard_bits, f"{folder}/grams-{model_id}"
        )
    model = LanguageModel(
        vocabulary, f"{folder}/grams-{model_id}", shard_bits, count_stats
    )
    Folder(spark, folder).write_json("model.json", asdict(model))
    return model


def score_texts(
    docs: DataFrame, model: LanguageModel, mapped_bytes: int = 4 << 30
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `score` (the text's log10 probability), `perplexity` and `base_score`.

    `base_score` is the log10 probability under a unigram model with add-0.5 smoothing. Unknown words
    share one extra vocabulary entry, so all scores are finite. Null and empty texts are scored as one end token.
    All rows are preserved, empty input gives empty output, and existing columns with these names are replaced.

    Models of up to `mapped_bytes` are memory-mapped on every worker. For larger models, lookups are shuffled
    to the shards instead, one wave of texts at a time. Both strategies produce the same scores.
    """
    spark = docs.sparkSession
    folders = (model.vocabulary.folder, model.folder)
    if (
        model_bytes := sum(Folder(spark, folder).size() for folder in folders)
    ) > mapped_bytes:
        return _score_by_routing(docs, model, model_bytes)
    vocab_folder, ngram_folder = (LocalFolder.of(spark, folder) for folder in folders)

    def create_scorer() -> TextFunction:
        ngram_tables = (
            HashArrays(ngram_folder, width, model.shard_bits, num_cols)
            for width, num_cols in model.columns.items()
        )
        return _Scorer(
            model,
            [
                HashArrays(vocab_folder, 0, model.vocabulary.shard_bits, 2),
                *ngram_tables,
            ],
        ).score

    return with_struct_fields(docs, map_texts(create_scorer, _SCORE_SCHEMA))


def _score_by_routing(
    docs: DataFrame, model: LanguageModel, model_bytes: int
) -> DataFrame:
    """Write rows partitioned by wave and score each wave, keeping its scores and releasing its shuffles before the next."""
    spark = docs.sparkSession
    folder = resolve_output_folder(docs.sparkSession, None, "scored-texts")
    text_bytes = (
        docs.agg(F.sum(octet_length(sanitized_text_column()) + 1)).first()[0] or 0
    )
    num_waves = (
        text_bytes // max(model_bytes // _WAVES_PER_MODEL, _LEAST_WAVE_BYTES) + 1
    )
    numbered = docs.select(
        struct("*").alias("own"), monotonically_increasing_id().alias("row_no")
    )
    numbered = numbered.withColumn("wave", expr(f"pmod(hash(row_no), {num_waves})"))
    numbered.write.partitionBy("wave").parquet(f"{folder}/rows", compression="zstd")
    numbered = spark.read.schema(numbered.schema).parquet(f"{folder}/rows")
    batch_cols = aliased_columns(
        batch=f"pmod(xxhash64(row_no), {text_bytes // num_waves // CHUNK_BYTES + 1})"
    )

    def score_wave(wave: int) -> DataFrame:
        texts = numbered.where(f"wave = {wave}").select("row_no", "own.text")
        texts = texts.select(
            *batch_cols, "row_no", sanitized_text_column().alias("text")
        )
        return save(_compute_routed_scores(texts, model), f"{folder}/scores-{wave}")

    with releasing_shuffles(spark):
        scores = union_all(*map(score_wave, range(num_waves)))
    score_names = scores.schema["scores"].dataType.names
    passthrough_cols = (
        col("own")[name].alias(name) for name in docs.columns if name not in score_names
    )
    return numbered.join(scores.hint("merge"), "row_no").select(
        *passthrough_cols, "scores.*"
    )


def _compute_routed_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each `batch` of texts by looking up its word ids, then the n-grams built from those ids."""
    batches = repartition_for_compute(texts, "batch").groupBy("batch")
    vocabulary = model.vocabulary

    def build_word_requests(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        _, hashes, _ = _tokenize(rows["text"].combine_chunks())
        return build_requests(
            key[0].as_py(), 0, hash_columns(hashes), vocabulary.shard_bits
        )

    def build_ngram_requests(
        key: tuple[pa.Scalar], rows: pa.Table, responses: pa.Table
    ) -> pa.Table:
        codes, hashes, lengths = _tokenize(rows["text"].combine_chunks())
        ids = downcast(
            LookupResponses(responses, 0, 2).look_up(hash_columns(hashes))[:, 1]
        )
        padded, _ = _pad_ids(ids[codes], lengths, len(model.columns) - 1)
        requests = (
            build_requests(key[0].as_py(), n, _hash_ngrams(padded, n), model.shard_bits)
            for n in model.columns
        )
        return pa.concat_tables(requests)

    def score_batch(rows: pa.Table, responses: pa.Table) -> pa.Table:
        scorer = _Scorer(
            model,
            [
                LookupResponses(responses, *table)
                for table in ({0: 2} | model.columns).items()
            ],
        )
        return pa.table(
            {
                "row_no": rows["row_no"],
                "scores": scorer.score(rows["text"].combine_chunks()),
            }
        )

    requests = batches.applyInArrow(build_word_requests, REQUEST_SCHEMA)
    word_responses = repartition_for_compute(
        resolve_requests(requests, vocabulary.folder, vocabulary.shard_bits, {0: 2}),
        "batch",
    )
    requests = batches.cogroup(word_responses.groupBy("batch")).applyInArrow(
        build_ngram_requests, REQUEST_SCHEMA
    )
    responses = union_all(
        word_responses,
        resolve_requests(requests, model.folder, model.shard_bits, model.columns),
    )
    return batches.cogroup(responses.groupBy("batch")).applyInArrow(
        score_batch, f"row_no long, scores {_SCORE_SCHEMA}"
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's dictionary code, the token hash for each code, and each text's length in tokens."""
    words = split_words(pc.ascii_lower(texts))
    codes, unique_words = factorize(words.values)
    # The end token is represented by the empty string.
    hashes = hash_strings(
        pa.concat_arrays([unique_words, pa.array([""], unique_words.type)])
    )
    return (
        np.insert(codes, np.cumsum(words.counts), len(unique_words)),
        hashes,
        words.counts + 1,
    )


def _pad_ids(
    ids: np.ndarray, lengths: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start symbols. Return the padded ids and the positions of the original tokens."""
    positions = np.arange(len(ids)) + padding * np.repeat(
        np.arange(1, len(lengths) + 1), lengths
    )
    padded = np.full(len(ids) + padding * len(lengths), _START, dtype=ids.dtype)
    padded[positions] = ids
    return padded, positions


def _hash_ngrams(padded: np.ndarray, width: int) -> np.ndarray:
    """Hash all n-grams of length `width`. Element i is the hash of the n-gram starting at position i."""
    return hash_columns(
        *(padded[offset : len(padded) - width + 1 + offset] for offset in range(width))
    )


def _shard_bits(spark: SparkSession, shards: int) -> int:
    return max(shards, spark.sparkContext.defaultParallelism - 1).bit_length()


def _count_words(texts: DataFrame, folder: str, shard_tokens: int) -> Vocabulary:
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Counts are aggregated before the shuffle, and distinct words are unlikely to average under eight bytes.
    sharding = Sharding(
        1, _shard_bits(texts.sparkSession, text_bytes // (8 * shard_tokens))
    )

    def count_chunk(chunk: pa.Array) -> Counts:
        codes, hashes, _ = _tokenize(chunk)
        return [hashes, downcast(np.bincount(codes))]

    def build_shard(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        hashes, (_, counts) = aggregate_counts(unpack_blocks(blocks), 1)
        ranks = np.argsort(np.argsort(~counts, kind="stable"))
        ids = downcast(_FIRST_WORD + (ranks << sharding.bits | shard))
        return _build_shard_row(
            0,
            shard,
            serialize_shard(hashes, [counts, ids], sharding.bits, np.uint64),
            counts,
        )

    (stats,) = _write(
        sharding.gather(sharding.count(texts, lambda: count_chunk)).applyInArrow(
            build_shard, _SHARD_SCHEMA
        ),
        folder,
        [0],
    )
    return Vocabulary(folder, sharding.bits, stats["total"], stats["distinct"])


def _count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, order: int, shard_bits: int, folder: str
) -> list[dict[str, int]]:
    """Write the shards for all orders and return their count statistics, starting at order 1.

    Each order's intermediate counts are used to build its table and the next lower order, then deleted.
    """
    spark = texts.sparkSession
    vocab_folder = LocalFolder.of(spark, vocabulary.folder)

    def create_counter() -> Callable[[pa.Array], Counts]:
        vocab_table = HashArrays(vocab_folder, 0, vocabulary.shard_bits, 2)

        def count_chunk(chunk: pa.Array) -> Counts:
            codes, hashes, lengths = _tokenize(chunk)
            padded, positions = _pad_ids(
                downcast(vocab_table.look_up(hash_columns(hashes))[:, 1])[codes],
                lengths,
                order - 1,
            )
            return [
                *(padded[positions - lag] for lag in reversed(range(order))),
                np.ones(len(positions), dtype=np.uint8),
            ]

        return count_chunk

    top_order_sharding = Sharding(order, shard_bits)
    count_stats = []
    blocks = top_order_sharding.count(texts, create_counter)
    with ExitStack() as cleanup_stack:
        if len(top_order_sharding.waves()) > 1:
            blocks = _save_blobs(
                blocks, f"{cleanup_stack.enter_context(scratch_folder(spark))}/blocks"
            )
        for width in range(order, 0, -1):
            with cleanup_stack.pop_all():
                scratch_dir = cleanup_stack.enter_context(scratch_folder(spark))
                stats, blocks = _write_order(
                    blocks, Sharding(width, shard_bits), folder, scratch_dir
                )
            count_stats.insert(0, stats)
    return count_stats


def _write_order(
    blocks: DataFrame, sharding: Sharding, folder: str, scratch_dir: str
) -> tuple[dict[str, int], DataFrame]:
    """Write one order's table in waves of shards. Return its count statistics and the next lower order's blocks."""
    width = sharding.width
    lower_sharding = Sharding(sharding.width - 1, sharding.bits)
    schema = StructType.fromDDL(
        f"{_SHARD_SCHEMA}, {BLOCK_DDL.removeprefix('shard long, ')}"
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def build_shard(key: tuple[pa.Scalar], shard_blocks: pa.Table) -> pa.Table:
        shard, (hashes, counts) = key[0].as_py(), aggregate_counts(
            unpack_blocks(shard_blocks), width
        )
        shard_row = _build_shard_row(
            width,
            shard,
            serialize_shard(hashes, counts[width:], sharding.bits, np.uint32),
            counts[width],
        )
        lower_blocks = (
            [
                lower_sharding.blocks(part, shard)
                for part in _compute_lower_order_counts(counts, width)
            ]
            if lower_sharding.width
            else []
        )
        return pa.concat_tables(
            [empty_table, shard_row, *lower_blocks], promote_options="default"
        )

    wave_stats, lower_blocks_by_wave = [], []
    for wave_index, wave_filter in enumerate(sharding.waves()):
        with scratch_folder(blocks.sparkSession) as wave_dir:
            rows = _save_blobs(
                sharding.gather(blocks.where(wave_filter)).applyInArrow(
                    build_shard, schema
                ),
                f"{wave_dir}/rows",
            )
            wave_stats += _write(
                rows.where("table IS NOT NULL").drop("size", "columns"), folder, [width]
            )
            lower_blocks = rows.where("table IS NULL").select(*blocks.columns)
            lower_blocks_by_wave.append(
                _save_blobs(lower_blocks, f"{scratch_dir}/{wave_index}")
                if lower_sharding.width
                else lower_blocks.limit(0)
            )
    return {
        name: sum(stats[name] for stats in wave_stats) for name in _COUNT_STAT_NAMES
    }, union_all(*lower_blocks_by_wave)


def _save_blobs(rows: DataFrame, path: str) -> DataFrame:
    """Like `save`, but for large, already compressed values. Small row groups keep read batches small."""
    parquet_options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    rows.write.options(
        **parquet_options, **{"parquet.enable.dictionary": False}
    ).parquet(path, compression="none")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _compute_lower_order_counts(counts: Counts, width: int) -> tuple[Counts, Counts]:
    """Derive the next lower order's counts (count, total, ones, twos, three or more) from distinct n-grams.

    Each n-gram adds 1 to its suffix's continuation count, the number of distinct preceding words. It also
    adds its count to its context's total, and 1 to the matching successor frequency bucket (1, 2 or 3+).
    """
    *word_ids, count = (column[counts[width] > 0] for column in counts[: width + 1])
    zeros = np.zeros(len(count), dtype=np.uint8)
    buckets = [mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)]
    return [*word_ids[1:], zeros + 1, zeros, zeros, zeros, zeros], [
        *word_ids[:-1],
        zeros,
        count,
        *buckets,
    ]


def _build_shard_row(
    table: int, shard: int, content: bytes, counts: np.ndarray
) -> pa.Table:
    stats = [
        int(counts.sum()),
        np.count_nonzero(counts),
        *(np.count_nonzero(counts == n) for n in (1, 2, 3, 4)),
    ]
    return pa.table(
        {"table": [table], "shard": [shard], "content": [content], "tally": [stats]}
    )


def _write(shards: DataFrame, folder: str, tables) -> list[dict[str, int]]:
    """Write the shards and sum each table's count statistics in one pass. Spark counts each write task only once."""
    sum_exprs = {
        f"{name}{table}": f"coalesce(sum(if(table = {table}, tally[{index}], 0)), 0)"
        for table in tables
        for index, name in enumerate(_COUNT_STAT_NAMES)
    }
    observation = Observation()
    write_shards(shards.observe(observation, *aliased_columns(**sum_exprs)), folder)
    metrics = observation.get
    return [
        {name: metrics[f"{name}{table}"] for name in _COUNT_STAT_NAMES}
        for table in tables
    ]


def _estimate_discounts(tally: dict[str, int]) -> np.ndarray:
    """Estimate the Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    counts_of_counts = [tally[name] for name in ("ones", "twos", "threes", "fours")]
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            count
            - (count + 1)
            * ratio
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


class _Scorer:
    """Per-task text scorer, backed by the vocabulary table and one n-gram table per order."""

    def __init__(
        self, model: LanguageModel, tables: Sequence[HashArrays | LookupResponses]
    ):
        self._model = model
        self._order = len(model.tallies)
        self._words, *self._grams = tables

    def score(self, texts: pa.Array) -> pa.Array:
        vocabulary = self._model.vocabulary
        codes, hashes, lengths = _tokenize(texts)
        counts, ids = self._words.look_up(hash_columns(hashes)).T
        unigram_log_probs = np.log10(
            (counts + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.size + 1))
        )
        start_offsets = np.cumsum(lengths) - lengths
        score = np.add.reduceat(
            np.log10(self._probabilities(downcast(ids), codes, lengths)), start_offsets
        )
        return make_struct_array(
            n_tokens=lengths,
            n_known=np.add.reduceat((counts > 0)[codes], start_offsets, dtype=np.int64),
            base_score=np.add.reduceat(unigram_log_probs[codes], start_offsets),
            score=score,
            perplexity=10 ** (-score / lengths),
        )

    def _probabilities(
        self, ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each token's probability given its context, interpolating order by order from the uniform distribution."""
        padded, positions = _pad_ids(ids[codes], lengths, self._order - 1)
        unigram_stats = self._model.tallies[0]
        context = np.array(
            [
                [
                    unigram_stats["total"],
                    unigram_stats["ones"],
                    unigram_stats["twos"],
                    unigram_stats["distinct"]
                    - unigram_stats["ones"]
                    - unigram_stats["twos"],
                ]
            ]
        )
        probability = 1 / (self._model.vocabulary.size + 1)
        for width, (table, stats) in enumerate(
            zip(self._grams, self._model.tallies), 1
        ):
            if width == 1:
                id_codes, unique_ids = factorize(padded)
                rows = table.look_up(hash_columns(unique_ids.to_numpy())).take(
                    id_codes, axis=0
                )
            else:
                rows = table.look_up(_hash_ngrams(padded, width))
            count = rows[positions - width + 1, 0]
            total = context[:, 0]
            discounts = _estimate_discounts(stats)
            mass = (
                count
                - discounts[np.minimum(count, 3)]
                + context[:, 1:] @ discounts[1:] * probability
            )
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            context = rows.take(positions - width, axis=0)[:, 1:]
        return probability
