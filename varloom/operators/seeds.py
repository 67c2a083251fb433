"""Two-level seed index for read mapping: rare k-mers map to positions, frequent k-mers to a repeat family.

A frequent k-mer is anchored at its first occurrence, and k-mers anchored in the same short bin form a
family. Every occurrence of any of them is a repeat copy. Each family has one row for its consensus and
one per copy for that copy's differences from it, so row size does not grow with the number of copies.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from varloom.execution import (
    broadcast_if_small,
    can_broadcast,
    checkpoint,
    checkpoint_with_metrics,
    run_in_parallel,
    repartition_by_output_rows,
    join_groups,
    join_skewed,
    materialize_lookup_table,
    releasing_shuffles,
    save_with_metrics,
    get_partition_count,
    total_bytes,
    union_all,
)
from varloom.functions import derive, aliased_columns
from varloom.functions.differences import LANE, LANE_OVERLAP, describe_family
from varloom.functions.packed_words import PACKED, PLACE_RECORD, packed, word_keys
from varloom.functions.text import matches
from varloom.functions.vectorized import flatten_strings, coalesce_batches
from varloom.operators.genome import PAGE_SIZE, Genome, page_start, slice_bases_sql
from varloom.operators.intervals import Span
from varloom.storage import Folder, resolve_output_folder

FAMILY_KEYS = ["family", "part"]

_KMER_KEYS = ["word", "kmer"]
_PAGE_KEYS = ["chrom", "page_start"]
# Approximate size of a k-mer row in a sort. Wider rows count as several k-mers when sizing tasks.
_BYTES_PER_KMER = 64
_PACK_BATCH_SIZE = 16 * 1024 * 1024
_TABLE_SCHEMAS = {
    "pages": "chrom string, page_start bigint, page_bases binary, is_clean boolean",
    "words": "word bigint, kmer string, chrom string, pos bigint, occurrences bigint",
    "homes": "word bigint, family bigint, offset bigint, parts bigint, group_size bigint",
    "families": """family bigint, part bigint, copies int, consensus string, shares binary,
        chrom string, origin bigint, high array<bigint>, low array<bigint>, keys array<int>""",
}


@dataclass(frozen=True)
class SeedSettings:
    """Settings for the k-mer length, the maximum occurrences of a rare k-mer, and repeat family size.

    A family's consensus covers any read of up to `read_length` bases that contains one of its k-mers.
    Longer reads are still mapped, but must be aligned to more copies. A family is split into parts, each
    with its own consensus, if its k-mers have more than `copies_per_part` occurrences.
    """

    word_length: int = 19
    rare_occurrences: int = 16
    read_length: int = 160
    copies_per_part: int = 32_768

    @property
    def flank(self) -> int:
        return self.read_length - self.word_length

    @property
    def lanes(self) -> int:
        return (self.flank + self.read_length) // LANE + 2

    @property
    def span(self) -> int:
        """The length of a consensus sequence."""
        return self.lanes * LANE + LANE_OVERLAP


class SeedIndex:
    """A persisted index of genome `pages`, k-mers (`words`), frequent k-mer anchors (`homes`) and repeat `families`.

    If the families are still being written, the first access to them blocks on `families_future`.
    """

    def __init__(
        self, spark: SparkSession, path: str, families_future: Future | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._in_progress = families_future
        metadata = self._folder.read_json("words.json")
        self.seeding = SeedSettings(**metadata["seeding"])
        self.pages_bytes = metadata["pages_bytes"]
        self.pages, self.words, self.homes = map(
            self._read, ("pages", "words", "homes")
        )

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self._folder.path}/{name}"
        )

    @cached_property
    def families(self) -> DataFrame:
        if self._in_progress:
            self._in_progress.result()
        return self._read("families")

    @cached_property
    def broadcast_pages(self) -> Broadcast | None:
        """The broadcast table for `HeldPages`, or None if the pages' measured size exceeds the broadcast threshold."""
        if not can_broadcast(self._spark, self.pages_bytes):
            return None
        pages = self.pages.selectExpr(
            "chrom", "page_start", f"substr(page_bases, 1, {PAGE_SIZE}) AS page_bases"
        ).toArrow()
        return self._spark.sparkContext.broadcast(
            pages.sort_by([("chrom", "ascending"), ("page_start", "ascending")])
        )

    @cached_property
    def packed_places(self) -> tuple[DataFrame, int]:
        """Packed rows of rare k-mer positions and frequent k-mer anchors, along with the bucket count."""
        # Pages overlap, so every base is stored twice.
        num_buckets = get_partition_count(self._spark, self.pages_bytes // 2)
        kmer_length = self.seeding.word_length

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, _PACK_BATCH_SIZE):
                (bases, offsets), records = flatten_strings(batch["kmer"]), np.empty(
                    len(batch), PLACE_RECORD
                )
                records["key"] = keys = word_keys(bases, offsets[:-1], kmer_length)
                for name in PLACE_RECORD["place"].names:
                    records["place"][name] = batch[name].to_numpy(zero_copy_only=False)
                yield packed(records, keys, num_buckets)

        is_rare = f"occurrences <= {self.seeding.rare_occurrences}"
        frequent_kmers = (
            self.words.where(f"NOT {is_rare}")
            .select(*_KMER_KEYS)
            .distinct()
            .join(self.homes.hint("merge"), "word")
        )
        positions = union_all(
            self.words.where(is_rare).selectExpr(
                "kmer", "xxhash64(chrom) AS target", "pos", "false AS in_family"
            ),
            frequent_kmers.selectExpr(
                "kmer", "family AS target", "offset + 1 AS pos", "true AS in_family"
            ),
        )
        return checkpoint(positions.mapInArrow(pack_batches, PACKED)), num_buckets

    @cached_property
    def _contigs(self) -> DataFrame:
        return materialize_lookup_table(
            self.pages.selectExpr("chrom", "xxhash64(chrom) AS target").distinct()
        )

    def with_targets(self, df: DataFrame) -> DataFrame:
        """Resolve each row's `target` from `packed_places` to a `chrom` or a `family`."""
        return derive(
            df.join(self._contigs, "target", "left"),
            family="if(in_family, target, NULL)",
        )

    def fetch_windows(
        self, df: DataFrame, span: Span, row_key: str, estimated_rows: int
    ) -> DataFrame:
        """Add the reference bases of each row's span as `window`.

        Spans must be at most one page long. Rows whose span is past the end of the contig may be dropped.
        """
        return _with_windows(
            df, self.pages, self.pages_bytes, span, row_key, estimated_rows
        )


def _with_windows(
    df: DataFrame,
    pages: DataFrame,
    pages_bytes: int,
    span: Span,
    row_key: str,
    estimated_rows: int,
) -> DataFrame:
    keyed_by_page = derive(df, page_start=page_start(span))
    joined = join_skewed(
        keyed_by_page,
        pages.drop("is_clean"),
        ["chrom", "page_start"],
        row_key,
        estimated_rows,
        pages_bytes,
    )
    return joined.selectExpr(
        *df.columns, f"{slice_bases_sql('page_bases', 'page_start', span)} AS window"
    )


def build_seed_index(
    genome: Genome, seeding: SeedSettings = SeedSettings(), path: str | None = None
) -> SeedIndex:
    """Index the genome's plus strand and write the index to `path`, which defaults to the shared folder."""
    with building_index(genome, seeding, path) as index:
        return index


@contextmanager
def building_index(
    genome: Genome, seeding: SeedSettings = SeedSettings(), path: str | None = None
) -> Iterator[SeedIndex]:
    """Like `build_seed_index`, but yield the index so k-mer lookups can start while families are still being written."""
    spark = genome.tiles.sparkSession
    path, pages = resolve_output_folder(spark, path, "index"), genome.pages()
    pages, page_metrics = save_with_metrics(
        pages, f"{path}/pages", size=total_bytes(pages), rows="count(*)"
    )
    # Repartition first: stored pages are so compact that one file split would yield tens of millions of k-mers.
    num_kmers = PAGE_SIZE * page_metrics["rows"]
    page_kmers = extract_genome_kmers(
        repartition_by_output_rows(pages, "chrom", "page_start", yielding=num_kmers),
        seeding.word_length,
        "page_start",
    )
    kmers = page_kmers.drop("page_start")
    counts_by_page = page_kmers.groupBy("chrom", "page_start", *_KMER_KEYS).count()
    by_kmer = repartition_by_output_rows(
        counts_by_page.select(*_KMER_KEYS, "count"), "word", yielding=num_kmers
    ).groupBy(*_KMER_KEYS)
    repeated_kmers = by_kmer.agg(*aliased_columns(group_size="sum(count)")).where(
        "group_size > 1"
    )
    with releasing_shuffles(spark):
        repeated_kmers, repeat_metrics = checkpoint_with_metrics(
            repeated_kmers, size=total_bytes(repeated_kmers)
        )

    def write_kmers() -> None:
        kmers_with_counts = join_groups(
            kmers,
            repeated_kmers,
            _KMER_KEYS,
            "pos",
            repeat_metrics["size"],
            "left",
            num_kmers,
        )
        derive(kmers_with_counts, occurrences="coalesce(group_size, 1)").drop(
            "group_size"
        ).write.parquet(f"{path}/words")

    def write_anchors() -> tuple[DataFrame, dict]:
        frequent_kmers = repeated_kmers.where(
            f"group_size > {seeding.rare_occurrences}"
        )
        anchors = _assign_kmer_families(
            join_groups(kmers, frequent_kmers, _KMER_KEYS, "pos", count=num_kmers),
            seeding,
        )
        return save_with_metrics(
            anchors,
            f"{path}/homes",
            size=total_bytes(anchors),
            places="coalesce(sum(group_size), 0)",
        )

    def build_family_rows(copies: pa.Table) -> pa.Table:
        return describe_family(copies, seeding.span)

    def write_families(anchors: DataFrame, anchor_metrics: dict) -> None:
        positions = join_groups(
            kmers, anchors, ["word"], "pos", anchor_metrics["size"], count=num_kmers
        )
        span = ("origin", f"origin + {seeding.span}")
        copies = derive(
            positions,
            origin="pos - 1 - offset",
            part="pmod(xxhash64(chrom, origin), parts)",
        )
        copies = derive(copies, page_start=page_start(span)).select(
            *FAMILY_KEYS, *_PAGE_KEYS, "origin"
        )
        copies = repartition_by_output_rows(
            copies,
            *_PAGE_KEYS,
            yielding=anchor_metrics["places"] + page_metrics["size"] // _BYTES_PER_KMER,
        ).distinct()
        windows = copies.join(
            broadcast_if_small(pages, page_metrics["size"]), _PAGE_KEYS
        ).select(
            *FAMILY_KEYS,
            "chrom",
            "origin",
            *aliased_columns(window=slice_bases_sql("page_bases", "page_start", span)),
        )
        windows = repartition_by_output_rows(
            windows,
            *FAMILY_KEYS,
            yielding=anchor_metrics["places"] * (1 + seeding.span // _BYTES_PER_KMER),
        )
        families = windows.groupBy(*FAMILY_KEYS).applyInArrow(
            build_family_rows, _TABLE_SCHEMAS["families"]
        )
        families.write.parquet(f"{path}/families")

    with releasing_shuffles(spark):
        anchors_and_metrics, _ = run_in_parallel(spark, write_anchors, write_kmers)
    Folder(spark, path).write_json(
        "words.json", {"seeding": asdict(seeding), "pages_bytes": page_metrics["size"]}
    )
    with ThreadPoolExecutor(1) as pool:
        families_future = pool.submit(
            inheritable_thread_target(spark)(write_families), *anchors_and_metrics
        )
        yield SeedIndex(spark, path, families_future)
        families_future.result()


def _assign_kmer_families(
    frequent_kmers: DataFrame, seeding: SeedSettings
) -> DataFrame:
    """Return each frequent k-mer's `family`, the family's number of `parts`, and the k-mer's `offset` in the consensus."""
    bin_size = seeding.span - seeding.flank - seeding.read_length + 1
    return derive(
        frequent_kmers.groupBy("word").agg(
            *aliased_columns(home="min(struct(chrom, pos))", group_size="count(*)")
        ),
        parts=f"shiftleft(1L, int(ceil(log2(ceil(group_size / {seeding.copies_per_part})))))",
        family=f"xxhash64(home.chrom, (home.pos - 1) div {bin_size}, parts)",
        offset=f"(home.pos - 1) % {bin_size} + {seeding.flank}",
    ).drop("home")


def seed_table(index: SeedIndex, max_occurrences: int = 500) -> DataFrame:
    """Return one row per position with its `kmer`, excluding k-mers that occur more than `max_occurrences` times."""
    seeds = index.words.where(f"occurrences <= {max_occurrences}")
    return seeds.selectExpr(
        "chrom", "pos", "kmer", "cast(occurrences AS int) AS occurrences"
    )


def build_family_report(index: SeedIndex) -> DataFrame:
    """Summarize each family part by contig: its `contig_copies`, their start position range, and its total `copies`."""
    consensus_rows = index.families.where("consensus IS NOT NULL").select(
        *FAMILY_KEYS, "copies", "consensus"
    )
    range_exprs = {
        "start_pos": "greatest(min(origin), 0)",
        "last_start_pos": "greatest(max(origin), 0)",
    }
    by_contig = index.families.where("consensus IS NULL").groupBy(*FAMILY_KEYS, "chrom")
    return by_contig.agg(
        *aliased_columns(contig_copies="count(*)", **range_exprs)
    ).join(consensus_rows.hint("merge"), FAMILY_KEYS)


def extract_genome_kmers(
    pages: DataFrame, kmer_length: int, *extra_columns: str
) -> DataFrame:
    """Extract each ACGT-only `kmer` from stored `Genome.pages` rows, with its hash (`word`), `chrom` and `pos`."""
    kmers = derive(
        pages.where(f"length(page_bases) >= {kmer_length}"),
        at=f"explode(sequence(1, least({PAGE_SIZE}, length(page_bases) - {kmer_length - 1})))",
        kmer=f"string(substr(page_bases, at, {kmer_length}))",
        word="xxhash64(kmer)",
        pos="page_start + at",
    )
    return kmers.where(f"is_clean OR {matches('kmer', '[ACGT]*')}").select(
        *_KMER_KEYS, "chrom", "pos", *extra_columns
    )
