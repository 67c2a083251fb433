"""Tests for training and scoring in waves (sequential batches), used when a corpus is too large for one shuffle."""

import random

from tests.llm.samples import documents, generate_text
from tests.llm.test_language_model import BruteForceModel
from tests.support import assert_same_rows
from varloom import storage
from varloom.llm import gram_counts, language_model
from varloom.llm.language_model import score_texts, train_language_model


def test_waves_match_brute_force_on_local_and_remote_storage_and_clean_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gram_counts, "BITS_PER_SHUFFLE", 2)
    monkeypatch.setattr(gram_counts, "BITS_PER_WAVE", 3)
    monkeypatch.setattr(language_model, "_WAVES_PER_MODEL", 1000)
    rows = [(n, generate_text(random.Random(n), n % 40, 50)) for n in range(100)]
    monkeypatch.setattr(
        language_model, "_LEAST_WAVE_BYTES", sum(len(text) for _, text in rows)
    )
    # Simulate remote storage with a viewfs path, which only Hadoop readers can open.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.waves.link./models", (tmp_path / "store").as_uri()
    )
    (tmp_path / "store").mkdir()
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    reference = BruteForceModel([text for _, text in rows[:80]], 3)
    for model_dir in (None, "viewfs://waves/models/model"):
        model = train_language_model(
            documents(spark, rows[:80]), folder=model_dir, shard_tokens=150
        )
        scores = score_texts(documents(spark, rows), model, mapped_bytes=0).select(
            "doc_id", "score"
        )
        assert_same_rows(
            scores,
            [
                {"doc_id": doc_id, "score": reference.score(text)}
                for doc_id, text in rows
            ],
        )
    assert len(list(tmp_path.glob("varloom/scored-texts-*/scores-*"))) == 4
    assert not list(tmp_path.glob("varloom/scratch-*"))
