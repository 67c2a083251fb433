"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, PII pseudonymization, packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except packing preserve their input columns, regardless of name. Every stage processes
texts without truncation, orders null IDs last, and returns an empty result for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from varloom.execution import releasing_shuffles, save
from varloom.llm import exact_dedup, jobs, pii, simhash, toxicity
from varloom.storage import resolve_output_folder

_PUBLIC_TRIAL_KEY = b"for trials only"


def _get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured pseudonymization key, or warn and fall back to a publicly known key for trial runs."""
    if spark.conf.get(jobs.PSEUDONYM_SECRET, None):
        return jobs.get_pseudonym_key(spark)
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can reverse these pseudonyms", jobs.PSEUDONYM_SECRET
    )
    return _PUBLIC_TRIAL_KEY


def review_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents pseudonymized with the pipeline's key, along with their PII spans."""
    return jobs.pseudonymize_documents(spark, sf_dir, _get_pseudonym_key(spark))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic.

    Null texts are scored as empty, scores at the threshold count as toxic, and duplicate rows get the same result.
    """
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.DECISION_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest.

    The smallest ID breaks ties, and duplicate rows collapse to one. Null, empty and blank texts form one group.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component of similar SimHash fingerprints.

    Null texts and texts without words have fingerprint zero and are matched as usual. Duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are preserved, and duplicate rows remain identical.

    Null texts become empty strings, and `n_chars`, if present, is recomputed from the new text.
    """
    result_df = docs.withColumn(
        "text", pii.build_pseudonym_column(_get_pseudonym_key(spark))["text"]
    )
    return (
        result_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else result_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document chunk with its token IDs.

    Null or empty texts become a single end token, and long texts are split into multiple chunks. Duplicate rows
    are each packed, ties in length are broken by ID, and other columns are dropped.
    """
    return jobs.pack_into_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages in order, writing each stage's output as Parquet under `out_dir` or the shared directory."""
    output_dir = resolve_output_folder(spark, out_dir, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
