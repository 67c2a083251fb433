"""End-to-end tests for pipeline results, file inputs and restart behavior."""

import gzip
import json
import random
import re
import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from tests.naive.common import Row, mean, reverse_complement
from tests.naive.variants import as_text
from tests.odd_rows import random_bases
from tests.support import assert_same_rows, read_output_fields, collect_rows
from varloom.cli import main
from varloom.jobs.catalog import JOBS
from varloom.operators.calling import CALL_COLUMNS

# A synthetic contig with a gene starting at position 301, and two variant haplotypes.
BACKGROUND = random_bases(random.Random(2), 1500)
CONTIG = (
    BACKGROUND[:298] + "CCATGAAATGG" + BACKGROUND[309:900] + "CGAT" + BACKGROUND[904:]
)
WITH_STOP = CONTIG[:303] + "T" + CONTIG[304:]
WITH_DELETION = CONTIG[:901] + CONTIG[903:]


def site_to_record(record_id, site):
    gt_by_sample = {call.sample_name: call.gt for call in site.calls}
    genotypes = [
        {
            "sample_name": cell.sample_name,
            "gt": gt_by_sample.get(cell.sample_name, "./."),
            "ad": cell.ad and [cell.ad[n] for n in site.kept],
            "pl": None,
        }
        for cell in site.cells
    ]
    info = f"AC={as_text(site.ac)};DP={site.dp};QD={site.qd};FS={site.fs};ReadPosRankSum={site.read_pos_rank_sum}"
    return Row(site, record_id=record_id, filters=None, info=info, genotypes=genotypes)


def test_cohort_update_is_idempotent(spark, finished, project):
    job = finished("update_cohort_calls")
    assert_same_rows(
        JOBS["update_cohort_calls"](spark, project.folder, str(job.folder)), job.rows
    )


def test_cohort_update_detects_changed_date(spark, finished, project, tmp_path):
    folder = shutil.copytree(
        finished("update_cohort_calls").folder, tmp_path / "update"
    )
    rows = collect_rows(
        JOBS["update_cohort_calls"](
            spark, project.folder, str(folder), datetime(1990, 1, 1, tzinfo=UTC)
        )
    )
    assert {row.change_kind for row in rows} == {"added"}


def write_genome_files(folder: Path) -> None:
    (folder / "genome.fa").write_text(
        ">c a contig\n" + "".join(CONTIG[n : n + 70] + "\n" for n in range(0, 1500, 70))
    )
    (folder / "genes.gff").write_text(
        "c . mRNA 301 600 . + . ID=t\nc . CDS 301 600 . + 0 Parent=t".replace(" ", "\t")
    )
    (folder / "core.bed").write_text("c\t0\t1500")


def write_sample(folder: Path, sample: str, haplotypes: list[str]) -> None:
    (folder / "fastq").mkdir(exist_ok=True)
    fragments = [
        haplotypes[n % len(haplotypes)][4 * n : 4 * n + 250] for n in range(310)
    ]
    for mate, strands in (1, fragments), (2, map(reverse_complement, fragments)):
        text = "".join(
            f"@r{n}/{mate} note\n{strand[:100]}\n+\n{'@' * 100}\n"
            for n, strand in enumerate(strands)
        )
        (folder / "fastq" / f"{sample}_R{mate}.fastq.gz").write_bytes(
            gzip.compress(text.encode())
        )


def test_cli_calls_simulated_variants_and_adds_samples_incrementally(
    spark, tmp_path, capsys
):
    def run_pipeline():
        inputs = {
            "fastq": "fastq",
            "fasta": "genome.fa",
            "gff": "genes.gff",
            "bed": "core.bed",
            "out": "run",
        }
        main(
            [
                "run",
                *(f"--{option}={tmp_path / name}" for option, name in inputs.items()),
            ]
        )
        return {
            name: path
            for name, action, path in map(
                str.split, capsys.readouterr().out.splitlines()
            )
            if action == "ran"
        }

    write_genome_files(tmp_path)
    write_sample(tmp_path, "pure", [WITH_STOP])
    assert "batches/0/map" in run_pipeline()
    assert not run_pipeline()
    write_sample(tmp_path, "mixed [1]", [CONTIG, WITH_DELETION])
    executed = run_pipeline()
    assert "batches/1/map" in executed and not any(
        name.startswith(("batches/0", "index", "transcripts")) for name in executed
    )

    expected = {
        ("pure", "304", "T", "stop_gained", "p.K2*"): 1,
        ("mixed [1]", "901", "C", "downstream_gene_variant", "NA"): 0.5,
    }
    header, *lines = read_output_fields(Path(executed["tables"]) / "long.tsv")
    rows = [Row(zip(header, fields)) for fields in lines]
    actual = {
        (row.sample_name, row.POS, row.ALT, row.Annotation, row["HGVS.p"]): float(
            row.alt_allele_freq
        )
        for row in rows
    }
    assert actual == pytest.approx(expected, abs=0.1)


def touch(path: str) -> None:
    Path(path).mkdir(parents=True)
    (Path(path) / "data").write_text("rows")
