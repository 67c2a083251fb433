"""Tests for job output files."""

import pytest

from tests.naive import alignments as naive_alignments
from tests.naive import calling as naive_calling
from tests.naive import effects as naive_effects
from tests.naive import genome as naive_genome
from tests.naive import studies as naive_studies
from tests.naive import variants as naive_variants
from tests.naive.common import Row, genotypes_of, grouped, parse_info, pl_at
from tests.support import (
    assert_same_rows,
    read_output_fields,
    get_only_version,
    read_parquet_rows,
    list_partition_dirs,
    read_output_text,
)
from varloom.sources.vcf import read_gvcfs


def read_vcf_records(output_dir, project):
    """Read an output VCF's records, asserting that the header comes first and the records are sorted."""
    lines = read_output_text(output_dir).split("\n")
    (header, *records), contig_lines = read_output_fields(output_dir), [
        line for line in lines if line.startswith("##contig")
    ]
    assert lines[0] == "##fileformat=VCFv4.2" and header[0] == "#CHROM"
    assert not any(
        line.startswith("#") for line in lines[len(lines) - len(records) - 1 :]
    )
    assert contig_lines == [
        f"##contig=<ID={chrom},length={len(bases)}>"
        for chrom, bases in project.contigs.items()
    ]
    sort_keys = [
        (naive_alignments.contig_key(project, fields[0]), int(fields[1]))
        for fields in records
    ]
    assert sort_keys == sorted(sort_keys)
    return [Row(zip(header, fields, strict=True)) for fields in records]


def parse_sample_fields(record, sample):
    return dict(zip(record.FORMAT.split(":"), record[sample].split(":"), strict=True))


def test_writes_reference_genome_files(finished, project):
    job = finished("prepare_reference")
    contigs = list(naive_genome.prepare_reference(project))
    assert read_output_text(job.folder / "genome.fa") == naive_genome.fasta_text(
        project
    )
    assert read_output_fields(job.folder / "genome.fa.fai") == [
        [c.chrom, str(c.contig_length), str(c.fasta_offset), "60", "61"]
        for c in contigs
    ]
    assert read_output_fields(job.folder / "genome.dict")[1:] == [
        ["@SQ", f"SN:{c.chrom}", f"LN:{c.contig_length}", f"M5:{c.md5_hex}"]
        for c in contigs
    ]
    assert read_output_text(job.folder / "genes.bed") == "".join(
        f"{row.bed_text}\n" for row in naive_genome.gff_to_bed(project)
    )


@pytest.mark.parametrize(
    ("name", "table", "well_formed", "skipped"),
    [
        ("read_gff", "gff_lines", naive_genome.read_gff, ("#",)),
        ("read_bed", "bed_lines", naive_genome.read_bed, ("#", "track", "browser")),
    ],
)
def test_malformed_lines_are_quarantined(
    finished, project, name, table, well_formed, skipped
):
    data_line_ids = {
        line.line_id
        for line in getattr(project, table)
        if line.line_text.strip() and not line.line_text.startswith(skipped)
    }
    expected = data_line_ids - {row.line_id for row in well_formed(project)}
    assert (
        expected
        and {
            row.line_id
            for row in read_parquet_rows(finished(name).folder / "quarantine")
        }
        == expected
    )


@pytest.mark.parametrize(
    "name", ["sort_by_coordinate", "mark_duplicates", "remove_duplicates"]
)
def test_alignments_are_partitioned_by_sample_and_sorted_by_coordinate(
    finished, project, name
):
    job = finished(name)
    for sample, sample_rows in grouped(job.rows, "sample_name").items():
        sort_keys = [
            naive_alignments.coordinate_key(project, row)
            for row in read_parquet_rows(
                list_partition_dirs(job.folder / "alignments")[sample]
            )
        ]
        assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(sample_rows)


def test_gvcfs_round_trip_with_phasing(spark, finished, project):
    job = finished("call_sample_gvcfs")
    assert all(
        read_vcf_records(path, project)
        for path in list_partition_dirs(job.folder / "g.vcf").values()
    )
    phased = {
        (row.sample_name, row.chrom, row.pos): row
        for row in naive_calling.phase_variants(project)
    }
    unphased = dict.fromkeys(("pgt", "pid", "ps"))
    expected = [
        phased.get((row.sample_name, row.chrom, row.pos), unphased) | row
        for row in job.rows
    ]
    assert_same_rows(
        read_gvcfs(spark, str(job.folder / "g.vcf")).drop("record_id", "called_at"),
        expected,
    )


def test_cohort_store_lists_its_samples(finished, project):
    samples_text = read_output_text(
        get_only_version(finished("import_cohort_store").folder / "store")
        / "samples.txt"
    )
    assert samples_text.splitlines() == sorted(
        {record.sample_name for record in project.gvcf_records}
    )


def test_joint_vcf_includes_all_samples_for_retained_alleles(finished, project):
    sites = {
        (site.chrom, site.pos): site for site in naive_calling.joint_genotype(project)
    }
    samples = {record.sample_name for record in project.gvcf_records}
    for record in read_vcf_records(
        finished("joint_genotype").folder / "joint.vcf", project
    ):
        site, info = sites.pop((record["#CHROM"], int(record.POS))), parse_info(
            record.INFO
        )
        assert (info["AC"], info["AN"]) == (
            naive_variants.as_text(site.ac),
            str(site.an),
        )
        assert [float(freq) for freq in info["AF"].split(",")] == pytest.approx(
            [count / site.an for count in site.ac], abs=1e-6
        )
        gt_by_sample = {call.sample_name: call.gt for call in site.calls}
        assert {
            sample: parse_sample_fields(record, sample)["GT"] for sample in samples
        } == dict.fromkeys(samples, "./.") | gt_by_sample
        for entry in (
            entry for entry in site.cells if entry.sample_name in gt_by_sample
        ):
            sample_fields = parse_sample_fields(record, entry.sample_name)
            pl = [
                pl_at(entry.pl, site.kept[j], site.kept[k])
                for j, k in genotypes_of(len(site.kept))
            ]
            assert sample_fields["PL"] == naive_variants.as_text(
                [value - min(pl) for value in pl]
            )
            assert sample_fields["GQ"] == str(min(sorted(pl)[1] - min(pl), 99))
            assert sample_fields.get("AD", ".") == naive_variants.as_text(
                entry.ad and [entry.ad[n] for n in site.kept]
            )
    assert not sites


def test_annotated_vcf_has_all_effects_in_order(finished, project):
    hgvs_lookup = {
        (naive_variants.variant_key(row), row.transcript_id): row
        for row in naive_effects.hgvs_snp_names(project)
    }
    for record in read_vcf_records(
        finished("annotate_variants").folder / "annotated.vcf", project
    ):
        variant = record["#CHROM"], int(record.POS), record.REF, record.ALT
        entries = [
            Row(zip(naive_studies.EFFECT_FIELDS, entry.split("|"), strict=True))
            for entry in parse_info(record.INFO)["ANN"].split(",")
        ]
        for entry, effect in zip(
            entries, naive_effects.effects(project)[variant], strict=True
        ):
            assert (entry.allele, entry.annotation, entry.impact) == (
                record.ALT,
                effect.annotation,
                effect.impact,
            )
            assert entry.hgvs_c[:2] in ("c.", "n.", "g.")
            if expected_hgvs := hgvs_lookup.get((variant, effect.transcript_id)):
                assert (entry.hgvs_c, entry.hgvs_p or None) == (
                    expected_hgvs.hgvs_c,
                    expected_hgvs.hgvs_p,
                )


def test_sample_map_has_no_header(finished):
    job = finished("sample_vcf_map")
    assert read_output_fields(job.folder / "sample_map.tsv") == [
        [row.sample_name, row.file_path]
        for row in sorted(job.rows, key=lambda row: row.line_no)
    ]
