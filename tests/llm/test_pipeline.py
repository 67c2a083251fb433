from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.samples import read_column_by_id
from tests.support import collect_rows, read_parquet_rows
from varloom.llm import jobs
from varloom.llm.bpe import Codec


def write_tables(source_dir, target_dir, rows=None, extra_rows=()):
    """Copy the first `rows` corpus rows, adding `extra_rows` and columns that collide with operator column names."""
    docs = pq.read_table(source_dir / "documents.parquet").slice(0, rows)
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in extra_rows], docs.schema
    )
    docs = pa.concat_tables([docs, extra_docs])
    for name in ("score", "kept", "pii_spans"):
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))
    pq.write_table(docs, target_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(source_dir / "labels.parquet").slice(0, rows),
        target_dir / "labels.parquet",
    )
    return docs.column_names


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    # Synthetic documents, each targeting one stage. The email address is fictitious.
    first_text, second_text = (
        " ".join(f"{word}{n}" for n in range(2000)) for word in ("first", "second")
    )
    synthetic_docs = {
        -1: "you stupid worthless idiot, pathetic loser and moron, trash and scum",
        -2: f"{first_text} ",
        -3: first_text,
        -4: f"{second_text} again",
        -5: second_text,
        -6: "Write to someone@example.org today.",
        -7: None,
        -8: "a very long text " * 150_000,
    }
    columns = write_tables(
        data_root / "sf0.01",
        tmp_path,
        extra_rows=[*synthetic_docs.items(), (-5, second_text), (None, "no id")],
    )
    chunks = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    stage_outputs = [
        read_parquet_rows(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(row) == columns and row.score == row.kept == row.pii_spans == "mine"
        for rows in stage_outputs
        for row in rows
    )
    remaining_ids = [
        sorted(-row.doc_id for row in rows if row.doc_id in synthetic_docs)
        for rows in stage_outputs
    ]
    assert remaining_ids == [
        [2, 3, 4, 5, 5, 6, 7, 8],
        [2, 4, 5, 6, 7, 8],
        [2, 5, 6, 7, 8],
        [2, 5, 6, 7, 8],
    ]
    non_toxic_ids = {
        doc_id
        for doc_id, toxic in read_column_by_id(tmp_path, "labels", "toxic").items()
        if not toxic
    }
    assert len(non_toxic_ids - {row.doc_id for row in stage_outputs[0]}) <= 0.02 * len(
        non_toxic_ids
    )

    codec = Codec(jobs.get_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes())
    decoded_texts = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        decoded_texts[chunk.doc_id] += codec.decode(chunk.ids)
    assert decoded_texts == {
        row.doc_id: row.text.encode() + codec.decode(bytes(4))
        for row in stage_outputs[-1]
    }
    assert (
        decoded_texts[-6].startswith(b"Write to ")
        and b"someone" not in decoded_texts[-6]
    )


def test_handles_empty_input(spark, data_root, tmp_path):
    write_tables(data_root / "sf0.001", tmp_path, rows=0)
    assert not collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
