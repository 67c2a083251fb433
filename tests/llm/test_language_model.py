import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    ascii_lower,
    read_column_by_id,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from varloom.llm import gram_counts, jobs
from varloom.llm.language_model import LanguageModel, score_texts, train_language_model

START, END = " start", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


class BruteForceModel:
    """Reference n-gram model with interpolated modified Kneser-Ney smoothing, using dicts keyed by word tuples."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for ngram_size in range(order - 1, 0, -1):
            self.counts[ngram_size] = Counter(
                ngram[1:] for ngram in self.counts[ngram_size + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.reserves = defaultdict(float)
        for ngram_size, counts in self.counts.items():
            n = Counter(counts.values())
            estimates = all(n[k] for k in (1, 2, 3, 4)) and [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[ngram_size] = [
                0,
                *(estimates if estimates and min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.reserves[ngram[:-1]] += self.discounts[ngram_size][min(count, 3)]

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.reserves[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_brute_force_probabilities_sum_to_one():
    model = BruteForceModel(
        [generate_text(random.Random(n), 50, 40) for n in range(30)], 3
    )
    for context in [
        ("w1", "w2"),
        (START, START),
        ("unseen", "w1"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            model.probability(context + word)
            for word in [*model.counts[1], ("unseen",)]
        ) == pytest.approx(1)


def test_job_matches_brute_force(spark, corpus):
    texts = read_column_by_id(corpus, "documents", "text")
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    }
    model = BruteForceModel(train_texts.values(), 3)
    counts = Counter(token for text in train_texts.values() for token in tokenize(text))
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id not in train_texts,
            "n_tokens": len(tokens := tokenize(text)),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in tokens
            ),
            "score": (score := model.score(text)),
            "perplexity": 10 ** (-score / len(tokens)),
        }
        for doc_id, text in texts.items()
    ]
    assert_same_rows(jobs.score_by_language_model(spark, corpus), expected)


@pytest.mark.parametrize("order", [1, 4])
def test_non_default_orders_with_multi_stage_shuffle(spark, order, monkeypatch):
    monkeypatch.setattr(gram_counts, "BITS_PER_SHUFFLE", 2)
    rows = [(n, generate_text(random.Random(n % 70), n % 40, 50)) for n in range(100)]
    model = train_language_model(
        documents(spark, rows[:60] + rows[70:]), order, shard_tokens=200
    )
    reference = BruteForceModel([text for _, text in rows[:60] + rows[70:]], order)
    scores = score_texts(documents(spark, rows), model).select("doc_id", "score")
    assert_same_rows(
        scores,
        [{"doc_id": doc_id, "score": reference.score(text)} for doc_id, text in rows],
    )


def test_saved_model_handles_duplicate_rows_null_ids_and_column_collisions(
    spark, tmp_path
):
    rows = [(None, None), (1, "a b"), (1, "a b")]
    docs = documents(spark, rows).withColumns({"score": lit("x"), "shard": lit("mine")})
    assert train_language_model(docs, 2, str(tmp_path)) == (
        model := LanguageModel.load(spark, str(tmp_path))
    )
    reference = BruteForceModel([text for _, text in rows], 2)
    scores = score_texts(docs, model).select("doc_id", "shard", "score")
    assert_same_rows(
        scores,
        [
            {"doc_id": doc_id, "shard": "mine", "score": reference.score(text)}
            for doc_id, text in rows
        ],
    )


def test_fetches_models_from_remote_storage_without_collisions(spark, tmp_path):
    # Simulate remote storage with a viewfs path, which only Hadoop readers can open.
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./models", tmp_path.as_uri()
    )
    rows = [(n, generate_text(random.Random(n), 30, 50)) for n in range(40)]
    train_sets = {"one": rows[:20], "other": rows[20:]}
    scores = {}
    for name, train_rows in train_sets.items():
        model = train_language_model(
            documents(spark, train_rows), 2, f"viewfs://store/models/{name}/model"
        )
        scores[name] = score_texts(documents(spark, rows), model).select(
            "doc_id", "score"
        )
    for name, train_rows in train_sets.items():
        reference = BruteForceModel([text for _, text in train_rows], 2)
        assert_same_rows(
            scores[name],
            [
                {"doc_id": doc_id, "score": reference.score(text)}
                for doc_id, text in rows
            ],
        )


def test_routed_lookup_scores_match_memory_mapped_model(spark):
    rows = [
        *((n, generate_text(random.Random(n), n % 90)) for n in range(300)),
        *edge_case_rows(),
        (None, None),
        (1, "w1 w2"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("score", "batch", "row_no")}
    )
    model = train_language_model(docs.where("doc_id < 200"), shard_tokens=1000)
    routed_scores = score_texts(docs, model, mapped_bytes=0)
    assert_same_rows(routed_scores, collect_rows(score_texts(docs, model)))
    assert not collect_rows(score_texts(docs.limit(0), model, mapped_bytes=0))


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    (row,) = collect_rows(score_texts(documents(spark, [(1, "a b")]), model))
    assert (row.n_tokens, row.n_known, row.score, row.base_score) == (3, 0, 0, 0)
    assert not collect_rows(score_texts(documents(spark, []), model))
