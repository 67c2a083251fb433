"""Small test corpora. All texts, including any PII they contain, are synthetic."""

import random
import re
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "\n\nthree  spaced\twords \n",
    "ÉCOLE école Ecole no-break   em\u0085next 漢字 😀😀 a\x00b \x1c",
    "it's <|endoftext|> we'll 12345  \n\n  'x !!! ###",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "tie " * 60,
    "x" * 40_000,
    " " * 40_000 + "end ",
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random()):x}" for _ in range(n_words))


def edge_case_rows(first_id: int = 10**12) -> list[tuple]:
    """Return rows with edge-case texts, a text that exceeds the per-task chunk size, and extreme IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(
            generate_text(random.Random(seed), 4000, 10**12) for seed in range(75)
        ),
    ]
    return [
        *enumerate(texts, first_id),
        (-(2**63), "the least id"),
        (2**63 - 2, "a great id"),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_df(spark, "doc_id long, text string", rows)


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, label int", rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_column_by_id(data_dir: str | Path, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@contextmanager
def as_if_large(spark):
    """Temporarily disable broadcasting and enable salting for groups with more than five rows."""
    overrides = {
        "spark.varloom.broadcastLimitBytes": "-1",
        "spark.varloom.rowsPerSlice": "5",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
