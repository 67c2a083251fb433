import math
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    read_column_by_id,
    documents,
    create_labels_df,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from varloom.llm import jobs
from varloom.llm.labelled import sample_labelled_documents
from varloom.llm.quality_classifier import (
    fit_additive_model,
    score_quality,
    train_quality_classifier,
)
from varloom.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_forest,
    train_quality_rules,
)
from varloom.llm.statistics import count_statistics


def counts_of(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for i in range(3)
            }
        ),
    }


@given(st.lists(st.text("aé# \n\r", max_size=40), min_size=1, max_size=5))
def test_counts_match_brute_force(texts):
    actual = count_statistics(pa.array(texts))
    assert [
        {name: actual[name][i] for name in REPORTED_COUNTS} for i in range(len(texts))
    ] == [*map(counts_of, texts)]


def test_rules_job_computes_counts_without_truncation(spark, corpus):
    expected = [
        {"doc_id": doc_id, **counts_of(text)}
        for doc_id, text in read_column_by_id(corpus, "documents", "text").items()
    ]
    for row in expected:
        row["base_failed"] = (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        )
    result = jobs.judge_by_quality_rules(spark, corpus).toArrow()
    assert_same_rows(result.drop_columns(["kept", "score"]), expected)
    assert all(
        row["kept"] == (not row["base_failed"] and row["score"] >= 0.5)
        for row in result.to_pylist()
    )


def test_classifier_job_scores_every_document(spark, corpus):
    rows = collect_rows(jobs.classify_quality(spark, corpus))
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(corpus, "documents", "text")
    )
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)


@pytest.mark.parametrize(
    ("job", "verdict"),
    [(jobs.classify_quality, "predicted"), (jobs.judge_by_quality_rules, "kept")],
)
def test_held_out_accuracy(spark, data_root, job, verdict):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "quality")
    rows = collect_rows(
        job(spark, str(data_root / "sf0.1")).where("crc32(string(doc_id)) % 5 = 0")
    )
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        predictions = [
            row[verdict]
            for row in rows
            if labels.get(row.doc_id) == label and not row.get("base_failed")
        ]
        assert (
            len(predictions) > 30
            and np.mean(np.equal(predictions, label)) >= min_recall
        )


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.4)).astype(int)
    baseline, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], pairs=n_pairs)
        for n_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])
        for model in (baseline, pairwise)
    ]
    assert (1, 3) in pairwise.tables and accuracy[0] < 0.7 and accuracy[1] > 0.95


def test_forest_enforces_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    labels = (np.sin(9 * features) @ [1, 1, 1] + features @ [3, -3, 0] > 0).astype(int)
    model = fit_forest(features, labels, np.array([1, -1, 0]))
    signs = []
    for feature in range(3):
        grid = np.repeat(rng.random((40, 3)), 50, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 50), 40)
        signs.append(
            set(
                np.sign(
                    np.diff(model.probability(grid).reshape(40, 50)).round(12)
                ).ravel()
            )
            - {0}
        )
    assert signs == [{1}, {-1}, {1, -1}]


def generate_noisy_labels():
    """Generate three synthetic features with five possible values each, and noisy labels derived from them."""
    rng = np.random.default_rng(1)
    features = rng.integers(0, 5, (300, 3)).astype(float)
    return features, (
        features[:, 0] - (features[:, 1] - 2) ** 2 + rng.normal(0, 1, 300) > 0
    ).astype(int)


def brute_force_boosting(features, labels, terms, depth, ridge, least_gain, rate):
    """Fit one Newton-boosted tree per term (a list of columns) by exhaustive split search and return probabilities."""
    log_odds = np.full(
        len(labels), math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )

    def grow_tree(rows, columns, depth, probs):
        def compute_leaf_weight(indices):
            return sum(labels[i] - probs[i] for i in indices) / (
                sum(probs[i] * (1 - probs[i]) for i in indices) + ridge
            )

        def compute_gain(*nodes):
            return sum(
                compute_leaf_weight(indices)
                * sum(labels[i] - probs[i] for i in indices)
                / 2
                for indices in nodes
            )

        split_masks = [
            features[:, column] <= value for column in columns for value in range(4)
        ]
        best_split = max(
            (
                ([i for i in rows if m[i]], [i for i in rows if not m[i]])
                for m in split_masks
            ),
            key=lambda s: compute_gain(*s),
        )
        if depth and compute_gain(*best_split) > compute_gain(rows) + least_gain:
            for child_rows in best_split:
                grow_tree(child_rows, columns, depth - 1, probs)
        else:
            log_odds[rows] += rate * compute_leaf_weight(rows)

    for columns in terms:
        grow_tree(list(range(len(labels))), columns, depth, 1 / (1 + np.exp(-log_odds)))
    return 1 / (1 + np.exp(-log_odds))


def test_additive_model_matches_brute_force_cyclic_boosting():
    features, labels = generate_noisy_labels()
    expected = brute_force_boosting(
        features, labels, [[0], [1], [2]] * 4, depth=2, ridge=2, least_gain=0, rate=0.1
    )
    assert fit_additive_model(features, labels, pairs=0, cycles=4).probability(
        features
    ) == pytest.approx(expected)


def test_forest_matches_brute_force_boosting():
    features, labels = generate_noisy_labels()
    expected = brute_force_boosting(
        features, labels, [[0, 1, 2]] * 5, depth=3, ridge=1, least_gain=0.1, rate=0.2
    )
    forest = fit_forest(features, labels, np.zeros(3, dtype=int), trees=5, depth=3)
    assert forest.probability(features) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.classify_quality, 0, 5), (jobs.classify_toxicity, 2, 4)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, data_root, tmp_path, job, fold, folds
):
    table = pq.read_table(data_root / "sf0.001/labels.parquet")
    rows = table.to_pylist()
    for row in (
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    ):
        row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "labels.parquet"
    )
    shutil.copy(data_root / "sf0.001/documents.parquet", tmp_path)
    assert_same_rows(
        job(spark, str(tmp_path)), collect_rows(job(spark, str(data_root / "sf0.001")))
    )


def test_sampling_respects_size_limit_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, [*((n, f"text {n}") for n in range(30)), (3, "text 3"), (None, "no id")]
    )
    labels_df = create_labels_df(
        spark,
        [*((n, n % 2) for n in range(2, 60)), (0, None), (1, 7), (2, 1), (None, 1)],
    )
    all_rows = collect_rows(sample_labelled_documents(docs, labels_df, 100))
    expected = [(f"text {n}", n % 2 or n == 2) for n in range(2, 30)]
    assert sorted((row.text, row.label) for row in all_rows) == sorted(expected)
    assert_same_rows(
        sample_labelled_documents(docs.repartition(5), labels_df, 9),
        sorted(all_rows, key=lambda row: row.draw)[:9],
    )


@pytest.mark.parametrize(
    ("train", "apply"),
    [
        (train_quality_classifier, score_quality),
        (train_quality_rules, apply_quality_rules),
    ],
)
def test_handles_missing_labels_duplicate_rows_column_collisions_and_empty_input(
    spark, train, apply
):
    docs = documents(spark, [(None, None), (1, "a"), (1, "a")])
    docs = docs.withColumns({"score": lit("x"), "label": lit("mine")})
    model = train(docs, create_labels_df(spark, []))
    assert [(row.score, row.label) for row in collect_rows(apply(docs, model))] == [
        (0.5, "mine")
    ] * 3
    assert not collect_rows(apply(docs.limit(0), model))
