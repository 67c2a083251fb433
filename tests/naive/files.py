"""Brute-force reference implementations of the manifests and reports built from the project file listing."""

import re
from collections import Counter

from tests.naive.common import Row


def list_files_in_folder(data, folder):
    split_paths = ((file.file_path.split("/"), file) for file in data.project_files)
    return {
        parts[1]: file
        for parts, file in split_paths
        if len(parts) == 2 and parts[0] == folder
    }


def discover_samples(data):
    files = list_files_in_folder(data, "fastq")
    for name, r1_file in files.items():
        sample = name.removesuffix("_R1.fastq.gz")
        if sample and sample != name:
            r2_file = files.get(f"{sample}_R2.fastq.gz")
            yield Row(
                sample_name=sample,
                r1_path=r1_file.file_path,
                r2_path=r2_file.file_path if r2_file else None,
                total_bytes=r1_file.size_bytes + (r2_file.size_bytes if r2_file else 0),
                status="ok" if r2_file else "missing_mate",
            )


def fastq_rename_plan(data):
    files = list_files_in_folder(data, "fastq")
    fields = {
        name: name.split("_")
        for name in files
        if name.endswith(".fastq.gz") and not name.startswith(".")
    }
    new_names = {
        name: f"{parts[0]}_{parts[3]}.fastq.gz" if len(parts) > 3 else None
        for name, parts in fields.items()
    }
    name_counts = Counter(new_names.values())
    for name, new_name in new_names.items():
        status = (
            "skipped"
            if new_name is None
            else (
                "collision"
                if name_counts[new_name] > 1 or new_name in files
                else "rename"
            )
        )
        yield Row(files[name], new_name=new_name, status=status)


def sample_vcf_map(data):
    gvcfs = list_files_in_folder(data, "gvcf")
    fastqs = list_files_in_folder(data, "fastq")
    names = sorted(
        name.removesuffix(".gz")
        for name in gvcfs
        if name.endswith(".vcf.gz") and name != ".vcf.gz"
    )
    for line_no, name in enumerate(names, 1):
        sample = name.removesuffix(".vcf")
        yield Row(
            gvcfs[f"{name}.gz"],
            sample_name=sample,
            line_no=line_no,
            is_stale=f"{sample}_R1.fastq.gz" not in fastqs,
        )


def mapped_reads_stats(data):
    for name, file in list_files_in_folder(data, "flagstat").items():
        counts = {}
        for line in (file.file_text or "").split("\n"):
            if match := re.match(
                r"([0-9]{1,18}) \+ [0-9]{1,18} (in total|mapped|duplicates)", line
            ):
                counts.setdefault(match[2], int(match[1]))
        if name.endswith(".bam.flagstat.txt") and len(counts) == 3:
            yield Row(
                sample_id=name.removesuffix(".bam.flagstat.txt"),
                reads_mapped_total=counts["mapped"],
                reads_mapped_duplicates=counts["duplicates"],
                reads_mapped_unmapped=counts["in total"] - counts["mapped"],
            )
