"""Tests that compare job results with brute-force and SQL reference implementations."""

import duckdb
import numpy as np
import pytest

from tests.naive import alignments as naive_alignments
from tests.naive import calling as naive_calling
from tests.naive import effects as naive_effects
from tests.naive import files as naive_files
from tests.naive import genome as naive_genome
from tests.naive import mapping_quality as naive_mapping_quality
from tests.naive import reads as naive_reads
from tests.naive import studies as naive_studies
from tests.naive import variants as naive_variants
from tests.support import assert_same_rows
from varloom.jobs.catalog import JOBS
from varloom.jobs.sql import load_job_sql, jobs_with_sql
from varloom.schemas import TABLE_SCHEMAS

MODULES = (
    naive_genome,
    naive_files,
    naive_reads,
    naive_alignments,
    naive_mapping_quality,
    naive_calling,
    naive_variants,
    naive_effects,
    naive_studies,
)
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in MODULES
    for name in JOBS
    if hasattr(module, name)
}
BRUTE_FORCE["stream_mapping_summary"] = naive_mapping_quality.mapping_summary


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(finished, project, name):
    expected = list(BRUTE_FORCE[name](project))
    assert expected
    assert_same_rows(finished(name).table, expected)


@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_sql(finished, project, name):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{project.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(load_job_sql(name))
        assert expected.columns == finished(name).table.column_names
        assert_same_rows(
            finished(name).table,
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )


def test_cohort_allele_frequencies_maximize_likelihood(finished, project):
    def log_likelihood(pl_matrix, freq):
        likelihoods = 10 ** ((pl_matrix.min(axis=1, keepdims=True) - pl_matrix) / 10)
        with np.errstate(divide="ignore"):
            return np.log(
                likelihoods
                @ np.array([(1 - freq) ** 2, 2 * freq * (1 - freq), freq**2])
            ).sum(axis=0)

    rows_by_allele = {
        (row.record_id, row.alt_index): row
        for row in finished("cohort_allele_frequencies").rows
    }
    for allele in naive_variants.split_multiallelics(project):
        row = rows_by_allele.pop((allele.record_id, allele.alt_index))
        pl_matrix = np.array(
            [g.pl for g in allele.genotypes if g.pl and len(set(g.pl)) > 1]
        )
        assert row.sample_count == len(pl_matrix)
        if row.sample_count:
            assert (
                log_likelihood(pl_matrix, row.allele_freq)
                >= log_likelihood(pl_matrix, np.linspace(0, 1, 501)).max() - 1e-6
            )
        else:
            assert row.allele_freq is None
    assert not rows_by_allele
