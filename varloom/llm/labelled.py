"""Bounded, deterministic sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from varloom.execution import checkpoint, materialize_lookup_table
from varloom.llm.texts import sanitized_text_column


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the checkpointed `text` and `label` of up to `max_rows` documents with the lowest id hash (`draw`).

    `labels` has `doc_id` and `label` columns. Rows with a null id, no matching document, or a label other
    than 0 or 1 are ignored. If an id has multiple labels or texts, the maximum is used.
    """
    sampled_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        materialize_lookup_table(sampled_labels), "doc_id"
    )
    return checkpoint(
        sampled_docs.groupBy("draw", "label").agg(
            F.max(sanitized_text_column()).alias("text")
        )
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1 with add-one smoothing, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
