"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from varloom.jobs import (
    alignments,
    calling,
    effects,
    files,
    genome,
    mapping_quality,
    reads,
    runs,
    streams,
    studies,
    variants,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        runs,
        genome,
        files,
        reads,
        alignments,
        mapping_quality,
        calling,
        variants,
        effects,
        studies,
        streams,
    )
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
