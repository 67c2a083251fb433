import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from varloom.sources.read_manifest import ReadManifest


def write_reads(path, *reads):
    defaults = {
        "mate": 1,
        "quals": "FFFF",
        "sequenced_at": datetime(2024, 1, 1, tzinfo=UTC),
    }
    table = pa.Table.from_pylist(
        [
            defaults | {"sample_name": name, "read_name": b, "bases": b}
            for name, b in reads
        ]
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table.set_column(0, "mate", table["mate"].cast(pa.int32())), path)


def test_scans_only_new_and_modified_files(spark, tmp_path):
    def refresh_manifest():
        manifest = ReadManifest(
            spark, str(tmp_path / "reads"), str(tmp_path / "manifest")
        )
        return (
            [path.rpartition("/")[2] for path in manifest.scanned],
            manifest.samples(),
            manifest,
        )

    first_file = tmp_path / "reads" / "run [1].parquet"
    second_file = tmp_path / "reads" / "run2.parquet"
    write_reads(first_file, ("a", "ACGT"), ("a", "TTTT"), ("b", "ACGT"))
    scanned, before, _ = refresh_manifest()
    assert scanned == [first_file.name] and {
        name: reads for name, (reads, _) in before.items()
    } == {"a": 2, "b": 1}

    write_reads(first_file, ("b", "ACGT"), ("a", "TTTT"), ("a", "ACGT"), ("a", "ACGT"))
    assert refresh_manifest()[:2] == ([first_file.name], before)

    # Corrupt the file but preserve its size and mtime, so any attempt to rescan it would fail.
    file_stat = first_file.stat()
    first_file.write_bytes(bytes(file_stat.st_size))
    os.utime(first_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert refresh_manifest()[:2] == ([], before)

    write_reads(second_file, ("b", "GGGG"), ("c", "ACGT"))
    scanned, after, manifest = refresh_manifest()
    assert scanned == [second_file.name] and {
        name for name in after if after[name] != before.get(name)
    } == {"b", "c"}
    assert [row.bases for row in manifest.reads_of(["c"]).collect()] == ["ACGT"]

    second_file.unlink()
    assert refresh_manifest()[:2] == ([], before)
