import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import edge_case_rows


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest test corpus, with edge-case rows appended, and its labels."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(data_root / "sf0.001/documents.parquet")
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in edge_case_rows()],
        docs.schema,
    )
    pq.write_table(
        pa.concat_tables([docs, edge_cases]), corpus_dir / "documents.parquet"
    )
    shutil.copy(data_root / "sf0.001/labels.parquet", corpus_dir)
    return str(corpus_dir)
