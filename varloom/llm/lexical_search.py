"""Ranked lexical search: exact top-k BM25 retrieval over a sharded inverted index.

Each task indexes its own documents, so no text is shuffled and posting lists are bounded by the shard size,
even for frequent terms. Queries are sent to the shards in blocks, with only the posting lists they need,
and the per-shard results are merged. Scores are integers, so they do not depend on summation order.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from varloom.execution import (
    checkpoint_with_metrics,
    repartition_for_compute,
    join_groups,
    materialize_lookup_table,
    union_all,
)
from varloom.functions import derive, aliased_columns
from varloom.functions.vectorized import flatten_strings
from varloom.llm.interval_search import PostingLists, find_top_documents
from varloom.llm.texts import (
    Words,
    binary_slices,
    iter_chunks,
    factorize,
    map_texts,
    split_words,
    sanitized_text_column,
)
from varloom.storage import resolve_output_folder

# Each shard has one row per term, with shard-local document indices and term frequencies. The row for
# the empty term holds document metadata: the document ids, and their lengths in `counts`.
_INDEX_SCHEMA = "shard bigint, term string, size int, documents array<int>, counts array<int>, doc_ids array<bigint>"
_RESULT_SCHEMA = pa.schema(
    {"query_no": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
# Approximate number of postings per query batch, which bounds the number of search intervals.
_POSTINGS_PER_BATCH = 1 << 21

_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower(), dtype=np.uint8
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation k1 in tenths, and length normalization b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return k1 times each document's normalized length, in thousandths. Uses Python ints to avoid overflow."""
        relative_lengths = (
            self.b_percent * num_docs * doc_lengths.astype(object) // total_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_strings(texts)
    return split_words(
        binary_slices(_NORMALIZATION_TABLE[data], offsets).view(pa.large_string())
    )


def build_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = 16 << 20
) -> "LexicalIndex":
    """Build a full-text index of all terms and write it to `path`, by default under the shared folder.

    Each row is a separate document, including duplicate rows and rows with duplicate or null ids. Null, empty
    and other texts without terms are skipped. A text larger than `shard_bytes` gets its own shard.
    Other columns are ignored, and empty input produces an index that returns no results.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in zip(
            count(TaskContext.get().partitionId() << 32),
            _batch_into_shards(batches, shard_bytes),
        ):
            yield from _build_index_rows(shard_id, shard)

    folder = resolve_output_folder(docs.sparkSession, path, "lexical-index")
    texts = docs.select(
        col("doc_id").cast("long"), sanitized_text_column().alias("text")
    )
    texts.mapInArrow(index_partition, _INDEX_SCHEMA).write.parquet(folder)
    return LexicalIndex(docs.sparkSession, folder)


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *full_shards, remainder = (
            batch[row_slice] for row_slice in iter_chunks(batch["text"], shard_bytes)
        )
        yield from full_shards
        pending = [remainder]
    yield from pending


def _build_index_rows(shard_id: int, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one shard's index rows. Documents are numbered in id order, so indices and ids break ties the same way."""
    shard = shard.sort_by("doc_id")
    words = extract_terms(shard["text"])
    if not len(words.values):
        return
    has_terms, (codes, terms) = words.counts > 0, factorize(words.values)
    postings, term_freqs = np.unique(
        codes << 32 | (np.cumsum(has_terms) - 1)[words.owners], return_counts=True
    )

    def build_batch(
        batch_terms: pa.Array, sizes: np.ndarray, **list_values
    ) -> pa.RecordBatch:
        offsets = np.cumulative_sum(sizes, dtype=np.int32, include_initial=True)
        columns = {
            "shard": np.full(len(sizes), shard_id),
            "term": batch_terms.cast(pa.string()),
            "size": np.diff(offsets),
        }
        for name, dtype in (
            ("documents", pa.int32()),
            ("counts", pa.int32()),
            ("doc_ids", pa.int64()),
        ):
            nulls = pa.nulls(len(sizes), pa.list_(dtype))
            columns[name] = (
                pa.ListArray.from_arrays(offsets, pa.array(list_values[name], dtype))
                if name in list_values
                else nulls
            )
        return pa.record_batch(columns)

    doc_ids = shard["doc_id"].filter(has_terms)
    yield build_batch(
        pa.array([""]),
        np.array([len(doc_ids)]),
        counts=words.counts[has_terms],
        doc_ids=doc_ids,
    )
    yield build_batch(
        terms,
        np.bincount(postings >> 32),
        documents=postings & 0xFFFFFFFF,
        counts=term_freqs,
    )


class LexicalIndex:
    """A persisted inverted index, with its document count (`documents`) and total term count (`terms`)."""

    def __init__(self, spark: SparkSession, path: str):
        self._lists = spark.read.schema(_INDEX_SCHEMA).parquet(path)
        doc_lengths = self._lists.where("term = ''").selectExpr(
            "explode(counts) AS length"
        )
        self.documents, self.terms = doc_lengths.selectExpr(
            "count(1)", "coalesce(sum(length), 0)"
        ).first()

    def search(
        self,
        items: DataFrame,
        limit: int = 10,
        scoring: Bm25 = Bm25(),
        block_terms: int = 65_536,
    ) -> DataFrame:
        """Return the top documents scoring above 0 for each (`item_id`, `text`) row, as item_id, rank, doc_id, score.

        Query terms count once per occurrence. Ranks start at 1, and ties are broken by `doc_id`, nulls
        last. Each row is a separate query, including duplicate rows and rows with duplicate or null ids.
        Null and empty texts return no results, and other columns are ignored. Queries are sent to the shards
        in blocks of about `block_terms` terms.
        """
        if limit < 1:
            raise ValueError("limit must be at least 1")
        queries = items.select(
            "item_id",
            map_texts(lambda: _extract_term_lists, "array<string>").alias("terms"),
        )
        queries = derive(queries, query_no="monotonically_increasing_id()")
        queries, metrics = checkpoint_with_metrics(
            queries, terms="coalesce(sum(size(terms)), 0)"
        )
        query_blocks = derive(
            queries,
            block=f"pmod(hash(query_no), {metrics['terms'] // block_terms + 1})",
        )
        matched_postings = join_groups(
            self._lists.drop("size"),
            self._weighted_uses(query_blocks),
            ["term"],
            "shard",
        )
        corpus_stats = self.documents, self.terms

        def search_shard(posting_lists: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_shard(posting_lists, limit, scoring, corpus_stats),
                _RESULT_SCHEMA,
            )

        hits = repartition_for_compute(matched_postings, "block", "shard").groupBy(
            "block", "shard"
        )
        hits = hits.applyInArrow(
            search_shard, "query_no bigint, doc_id bigint, score bigint"
        )
        rank_window = Window.partitionBy("query_no").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked = hits.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= limit
        )
        return ranked.join(queries.hint("merge"), "query_no").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted_uses(self, queries: DataFrame) -> DataFrame:
        """For each block and term, return the queries containing it (`users`), its IDF and its posting list count."""
        query_terms = (
            queries.selectExpr("block", "query_no", "explode(terms) AS term")
            .groupBy("block", "term", "query_no")
            .agg(*aliased_columns(repeats="count(1)"))
            .groupBy("block", "term")
            .agg(*aliased_columns(users="collect_list(struct(query_no, repeats))"))
        )
        query_terms = union_all(
            query_terms, queries.selectExpr("block", "'' AS term").distinct()
        )
        unique_terms = materialize_lookup_table(query_terms.select("term").distinct())
        idf_expr = f"floor(1000 * ln({2 * self.documents + 2}D / (2 * sum(size) + 1)))"
        weights = self._lists.join(unique_terms, "term", "left_semi").groupBy("term")
        weights = weights.agg(
            *aliased_columns(weight=idf_expr, group_size="count(1)")
        ).where("weight > 0 OR term = ''")
        return query_terms.join(weights.hint("merge"), "term")


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    words = extract_terms(texts)
    offsets = np.cumulative_sum(words.counts, dtype=np.int32, include_initial=True)
    return pa.ListArray.from_arrays(offsets, words.values.cast(pa.string()))


def _search_shard(
    rows: pa.Table, limit: int, scoring: Bm25, corpus_stats: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the top documents in one shard for one block of queries."""
    doc_metadata, rows = rows.filter(pc.field("term") == ""), rows.filter(
        pc.field("term") != ""
    )
    if not len(rows):
        return
    doc_ids, doc_lengths = (
        pc.list_flatten(doc_metadata[name]).combine_chunks()
        for name in ("doc_ids", "counts")
    )
    doc_indices, term_freqs = (
        pc.list_flatten(rows[name]).to_numpy().astype(np.int64)
        for name in ("documents", "counts")
    )
    sizes = pc.list_value_length(rows["documents"]).to_numpy()
    saturated_tf = (
        1_000_000_000
        * term_freqs
        // (
            1000 * term_freqs
            + scoring.damping(doc_lengths.to_numpy(), *corpus_stats)[doc_indices]
        )
    )
    posting_lists = PostingLists(
        sizes, doc_indices, np.repeat(rows["weight"].to_numpy(), sizes) * saturated_tf
    )

    queries_by_term = rows["users"].combine_chunks()
    query_terms = np.stack(
        [
            *(field.to_numpy() for field in queries_by_term.flatten().flatten()),
            queries_by_term.value_parent_indices(),
        ]
    )
    query_nos, query_term_freqs, terms = query_terms[
        :, np.argsort(query_terms[0], kind="stable")
    ]
    posting_offsets = (np.cumsum(sizes[terms]) - sizes[terms])[
        np.searchsorted(query_nos, query_nos)
    ]
    for batch in np.split(
        np.arange(len(terms)),
        np.flatnonzero(np.diff(posting_offsets // _POSTINGS_PER_BATCH)) + 1,
    ):
        unique_query_nos, query_indices = np.unique(
            query_nos[batch], return_inverse=True
        )
        (hit_queries, hit_scores, hit_docs), _ = find_top_documents(
            posting_lists, query_indices, terms[batch], query_term_freqs[batch], limit
        )
        yield pa.record_batch(
            [unique_query_nos[hit_queries], doc_ids.take(hit_docs), hit_scores],
            schema=_RESULT_SCHEMA,
        )
