import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    read_column_by_id,
    documents,
    create_labels_df,
    generate_text,
)
from tests.support import collect_rows
from varloom.llm import jobs
from varloom.llm.toxicity import (
    drop_toxic,
    compute_feature_values,
    fit_ftrl,
    extract_hashed_features,
    score_toxicity,
    train_toxicity,
)


def test_held_out_accuracy(spark, data_root):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "toxic")
    rows = collect_rows(
        jobs.classify_toxicity(spark, str(data_root / "sf0.1")).where("held_out")
    )
    positive_rates = [
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_job_scores_every_document(spark, corpus):
    rows = collect_rows(jobs.classify_toxicity(spark, corpus))
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(corpus, "documents", "text")
    )
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)


def test_features_ignore_case_and_punctuation_and_respect_document_boundaries():
    doc_indices, features = extract_hashed_features(
        pa.array(["a b c é", "", "A, «b» c... É!", "a"])
    )
    assert np.bincount(doc_indices).tolist() == [4 + 3 + 2 + 1 + 4, 0, 14, 2]
    assert features[doc_indices == 0].tolist() == features[doc_indices == 2].tolist()


def test_sparse_model_learns_skip_gram(spark):
    # Synthetic texts whose label depends only on the order of two non-adjacent words.
    rng = random.Random(1)
    phrases = [
        ("you {} fool" if n % 4 == 0 else "fool {} you").format(f"x{n}")
        for n in range(600)
    ]
    docs = documents(
        spark,
        enumerate(
            f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}"
            for phrase in phrases
        ),
    )
    labels_df = create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(500)])
    model = train_toxicity(docs, labels_df)
    assert len(model.weights) < 100
    assert sorted(row.doc_id for row in collect_rows(drop_toxic(docs, model, 0.3))) == [
        n for n in range(600) if n % 4
    ]
    assert not len(train_toxicity(docs, labels_df, max_bytes=300).weights)


def test_weights_match_dense_ftrl_reference():
    rng = random.Random(2)
    examples = [
        sorted({int(300 ** rng.random()) for _ in range(12)}) for _ in range(300)
    ]
    labels = [int(7 in features or 20 in features) for features in examples]
    values = [rng.uniform(0.1, 3) for _ in range(300)] + [1]
    prior = math.log((sum(labels) + 1) / (301 - sum(labels)))
    z = [0.0] * 301
    n = [0.0] * 301

    def compute_weight(i):
        return -math.copysign(max(abs(z[i]) - 4 * (i < 300), 0), z[i]) / (
            (1 + math.sqrt(n[i])) / 0.6 + 0.1
        )

    for features, label in list(zip(examples, labels)) * 5:
        weights = {i: compute_weight(i) for i in [*features, 300]}
        error = (
            1 / (1 + math.exp(-prior - sum(w * values[i] for i, w in weights.items())))
            - label
        )
        for i, w in weights.items():
            gradient = error * values[i]
            z[i] += (
                gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.6 * w
            )
            n[i] += gradient**2
    model = fit_ftrl(
        list(map(np.array, examples)), np.array(labels), np.array(values[:300])
    )
    expected = {
        i: compute_weight(i) * values[i] for i in range(300) if compute_weight(i)
    }
    assert (
        dict(zip(model.features, model.weights)) == pytest.approx(expected, rel=1e-5)
        and len(expected) < 60
    )
    assert model.intercept == pytest.approx(prior + compute_weight(300))
    assert (
        compute_feature_values(list(map(np.array, examples)), np.array(labels)).min()
        > 0
    )


def test_handles_missing_labels_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(None, None), (1, "a"), (1, "a")])
    docs = docs.withColumns({"score": lit("x"), "label": lit("mine")})
    model = train_toxicity(docs, create_labels_df(spark, []))
    assert [
        (row.score, row.label) for row in collect_rows(score_toxicity(docs, model))
    ] == [(0.5, "mine")] * 3
    assert drop_toxic(docs, model, 0.3).count() == 3
    assert not collect_rows(score_toxicity(docs.limit(0), model))
