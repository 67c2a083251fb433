"""Each corpus operator as a job `(spark, data_dir)` over a folder with `documents.parquet` and `labels.parquet`.

The models are fitted on one fold of the documents, so that the other fold can tell how good they are.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from varloom.llm import (
    bpe,
    exact_dedup,
    language_model,
    lexical_search,
    line_dedup,
    packing,
    pii,
    prefix_bpe,
    quality_classifier,
    quality_rules,
    simhash,
    spelling,
    toxicity,
)
from varloom.storage import Folder

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
# Spark config entry for the pseudonymization key. Spark redacts entries with "secret" in their name from its logs.
PSEUDONYM_SECRET = "spark.varloom.pseudonymSecret"

# Approximate minimum size of a Spark input split.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024

# DuckDB equivalent of `find_exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(bare) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY bare ORDER BY code_points DESC, doc_id NULLS LAST)
"""

# DuckDB equivalent of `search_benchmark_items`.
BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, row_number() OVER () AS row_no, text FROM benchmark
    UNION ALL SELECT false, doc_id, row_number() OVER (), text FROM documents
), terms AS (
    SELECT is_item, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, row_no, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, row_no, term
), totals AS (
    SELECT count(DISTINCT row_no) AS documents, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT item.id AS item_id, item.row_no, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * documents + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * length * documents // all_terms)))) AS BIGINT) AS score
    FROM terms AS item JOIN postings USING (term), totals
    WHERE is_item GROUP BY item.id, item.row_no, doc_id, postings.row_no
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY row_no ORDER BY score DESC, doc_id NULLS LAST) AS INT) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus. Rows are expensive to process, so repartition across all cores if it is too small to split."""
    path = f"{data_dir}/documents.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    return (
        docs.repartition(num_cores, "doc_id")
        if Folder(spark, path).size() < num_cores * _SMALLEST_SPLIT_BYTES
        else docs
    )


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from the Spark config. There is no default, since a known key lets anyone reverse the pseudonyms."""
    if not (secret := spark.conf.get(PSEUDONYM_SECRET, None)):
        raise ValueError(f"Set {PSEUDONYM_SECRET} to the secret key of the pseudonyms.")
    return secret.encode()


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold`, based on the CRC-32 of its id. Null ids belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where(~held_out).select("doc_id", col(name).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = _read_training_labels(spark, data_dir, "toxic", _in_fold(2, 4))
    return toxicity.train_toxicity(read_documents(spark, data_dir), labels)


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per piece, with its token ids and their CRC-32."""
    pieces = packing.explode_pieces(
        packing.pack_sequences(docs, get_tokenizer_path("byte_bpe_50k.json"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms and list their spans. `key` defaults to the configured key."""
    pseudonymized = pii.pseudonymize(
        read_documents(spark, data_dir), key or get_pseudonym_key(spark)
    )
    return pseudonymized.select("doc_id", "text", "pii_spans")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that differ only in whitespace, and flag the document to keep in each group."""
    return exact_dedup.label_exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with an additive model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = quality_classifier.train_quality_classifier(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(quality_classifier.score_quality(docs, model), held_out)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to cost-balanced training sequences of 1,024 tokens."""
    return pack_into_pieces(read_documents(spark, data_dir)).drop("ids")


def judge_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass both the fixed rules and a boosted tree model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    model = quality_rules.train_quality_rules(
        docs, _read_training_labels(spark, data_dir, "quality", _in_fold(0, 5))
    )
    scored = quality_rules.apply_quality_rules(docs, model)
    return scored.select(
        "doc_id", *quality_rules.REPORTED_COUNTS, "base_failed", "kept", "score"
    )


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity under a trigram model trained on 80% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 5)
    model = language_model.train_language_model(docs.where(~held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line whose words have a Jaccard similarity of 0.8 or more with an earlier line of the corpus."""
    return line_dedup.deduplicate_lines(read_documents(spark, data_dir))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a sparse logistic regression model trained on 75% of the labels."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _in_fold(2, 4))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 4."""
    return simhash.group_by_simhash(read_documents(spark, data_dir)).drop("text_hash")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each text through BPE and return digests for auditing the token ids and the decoded text."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = bpe.decode_ids(
        bpe.encode_texts(read_documents(spark, data_dir), ranks_path), ranks_path
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def tokenize_by_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each text through prefix-table BPE and return digests of the token ids and the decoded text."""
    tokenizer = prefix_bpe.PrefixBpe(spark, get_tokenizer_path("byte_bpe_50k.json"))
    decoded = tokenizer.decode(tokenizer.encode(read_documents(spark, data_dir)))
    ids_digest_expr = (
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256"
    )
    return decoded.selectExpr(
        "doc_id", "n_tokens", ids_digest_expr, "sha2(decoded, 256) AS decoded_sha256"
    )


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of seven or more letters to a spelling at edit distance 1 that is ten times as frequent."""
    return spelling.group_variants(
        spelling.count_words(spelling.extract_words(read_documents(spark, data_dir), 7))
    )


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 documents for each item in `benchmark.parquet` to check for contamination."""
    index = lexical_search.build_index(read_documents(spark, data_dir))
    return index.search(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
