"""Exact duplicates, found by merging sorted runs of digests up a tree. Only built-in functions are used.

The documents' digests are dealt to nodes, each of which sorts its share into one run. In every
exchange, `fan_in` neighbouring nodes pool their runs: each takes one part of the digests from all
of them, and merges those runs into one. Every part of the digest space so follows its own binomial
tree to its own root, and no node ever holds more than about `run_length` entries, however large
the corpus. Equal texts collapse at every level, so a huge group of copies never meets in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from varloom.execution import join_groups
from varloom.functions import bind, aliased_columns
from varloom.llm.rows import KEEP_PRIORITY_SQL, filter_kept_rows, summarize_documents
from varloom.llm.texts import sanitized_text_column

_WHITE_SPACE = " \t\n\v\f\r"

# An entry is (content, best, copies). Runs are routed and sorted by the content's 64-bit digest, but entries
# collapse only once their SHA-256 and size are verified to be equal too. The least `best` then comes first.
_COLLAPSE_DUPLICATES_SQL = bind(
    """transform(heads, (head, k) -> struct(
        entries[head].content AS content,
        entries[head].best AS best,
        aggregate(
            slice(entries, head + 1, coalesce(get(heads, k + 1), size(entries)) - head), 0L, (sum, e) -> sum + e.copies
        ) AS copies))""",
    entries="sort_array(flatten(runs))",
    heads="filter(sequence(0, size(entries) - 1), i -> NOT entries[i].content <=> get(entries, i - 1).content)",
)


def label_exact_duplicates(
    docs: DataFrame, run_length: int = 8192, fan_in: int = 16
) -> DataFrame:
    """One row for each row of `docs`: doc_id, keep_id, group_size, kept, text_sha256 and text_hash.

    Texts are equal if they are identical without their ASCII white space, so null, empty and blank
    texts form one group. The row with the most code points stays, then that with the smallest id
    (null last). Of repeated rows, which all count in `group_size`, exactly one is `kept`.
    `text_sha256` is that of the text without white space, and `text_hash` the xxhash64 of the text
    as given. Other columns are ignored, and an empty table gives no rows.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, and at least 2")
    bare = sanitized_text_column()
    for character in _WHITE_SPACE:
        bare = replace(bare, lit(character), lit(""))
    content = struct(
        xxhash64(bare).alias("digest"),
        unhex(sha2(bare, 256)).alias("sha256"),
        octet_length(bare).alias("size"),
    )
    rows, count = summarize_documents(
        docs, content=content, code_points=length(sanitized_text_column())
    )
    nodes = (
        1
        << (
            max(
                count // run_length + 1,
                docs.sparkSession.sparkContext.defaultParallelism,
            )
            - 1
        ).bit_length()
    )
    runs, parts = _build_sorted_runs(rows, nodes), 1
    while parts < nodes:
        ways = min(fan_in, nodes // parts)
        runs = _merge_runs(_shuffle_runs(runs, parts, ways))
        parts = parts * ways
    groups = runs.selectExpr("inline(filter(run, e -> e.copies > 1))").selectExpr(
        "content",
        "best.seniority.doc_id AS keep_id",
        "best.seniority.row_no AS keep_row",
        "copies AS group_size",
    )
    return join_groups(rows, groups, ["content"], "row_no", how="left").select(
        "doc_id",
        *aliased_columns(
            keep_id="if(group_size IS NULL, doc_id, keep_id)",
            group_size="coalesce(group_size, 1L)",
            kept="coalesce(keep_row = row_no, true)",
            text_sha256="lower(hex(content.sha256))",
        ),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, with all their columns."""
    return filter_kept_rows(docs, label_exact_duplicates(docs))


def _build_sorted_runs(rows: DataFrame, nodes: int) -> DataFrame:
    """Deal the rows evenly, whatever their texts, and sort each node's share into a run."""
    entry = f"struct(content, struct(-code_points AS brevity, {KEEP_PRIORITY_SQL} AS seniority) AS best, 1L AS copies)"
    return _merge_runs(
        rows.select(
            *aliased_columns(
                node=f"pmod(xxhash64(row_no), {nodes})", run=f"array({entry})"
            )
        )
    )


def _shuffle_runs(runs: DataFrame, parts: int, ways: int) -> DataFrame:
    """Split each run among `ways` partners. Before, a node's digests equal its number modulo `parts`."""
    span = parts * ways
    partners = f"explode(sequence(0, {span - parts}, {parts}))"
    return (
        runs.select("node", "run", *aliased_columns(step=partners))
        .select(
            *aliased_columns(node=f"node - node % {span} + step + node % {parts}"),
            "run",
        )
        .select(
            "node",
            *aliased_columns(
                run=f"filter(run, e -> pmod(e.content.digest, {span}) = node % {span})"
            ),
        )
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the runs that each node has received. The sort finds the runs and only merges them."""
    received = runs.groupBy("node").agg(*aliased_columns(runs="collect_list(run)"))
    return received.where("exists(runs, run -> size(run) > 0)").select(
        "node", *aliased_columns(run=_COLLAPSE_DUPLICATES_SQL)
    )
