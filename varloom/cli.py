"""Command-line interface: `varloom run`, `varloom job`, `varloom import` and `varloom list`."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from inspect import getdoc, signature
from pathlib import Path

from varloom.jobs.catalog import JOBS
from varloom.plans.deliveries import import_delivery
from varloom.plans.full_run import analyse
from varloom.plans.settings import SWITCHES, RunSettings, with_changes
from varloom.plans.stages import StagedRun
from varloom.session import build_session
from varloom.sources.bed import parse_bed
from varloom.sources.lines import read_lines
from varloom.sources.project import FileProject, Tables

_INPUT_FILES = {
    "fastq": "the folder of <sample>_R1.fastq.gz and <sample>_R2.fastq.gz",
    "fasta": "the genome",
    "gff": "the gene models",
    "bed": "the regions in which to call variants",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="varloom", description="Variant analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="do the whole analysis, or finish one that stopped"
    )
    run_parser.add_argument("--out", required=True, help="the run folder")
    run_parser.add_argument(
        "--tables", help="a folder of Parquet tables, instead of the input files"
    )
    for name, help_text in _INPUT_FILES.items():
        run_parser.add_argument(f"--{name}", help=help_text)
    run_parser.add_argument(
        "--known-sites", help="a VCF of trusted variants, for soft filtering"
    )
    run_parser.add_argument(
        "--settings", type=Path, help="a JSON file of settings to change"
    )
    for switch, choices in SWITCHES.items():
        run_parser.add_argument(
            f"--{switch.replace('_', '-')}",
            choices=choices,
            help=f"default: {choices[0]}",
        )
    run_parser.set_defaults(command=_handle_run)

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of Parquet tables"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("--tables", required=True)
    job_parser.add_argument(
        "--out",
        required=True,
        help="the folder for the job's files and its result.parquet",
    )
    job_parser.set_defaults(command=_handle_job)

    import_parser = subparsers.add_parser(
        "import", help="merge a folder of <sample>.vcf.gz into a cohort store"
    )
    import_parser.add_argument("folder")
    import_parser.add_argument(
        "--date",
        required=True,
        type=datetime.fromisoformat,
        help="the later of two calls wins",
    )
    import_parser.add_argument("--bed", required=True, help=_INPUT_FILES["bed"])
    import_parser.add_argument("--ploidy", type=int, default=2)
    import_parser.add_argument("--out", required=True, help="the folder of the store")
    import_parser.set_defaults(command=_handle_import)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_handle_list
    )
    return parser


def _handle_run(options: argparse.Namespace) -> None:
    overrides = json.loads(options.settings.read_text()) if options.settings else {}
    overrides |= {
        switch: getattr(options, switch)
        for switch in SWITCHES
        if getattr(options, switch)
    }
    settings = with_changes(RunSettings(), overrides)
    files = [getattr(options, name) for name in _INPUT_FILES]
    if any(files) if options.tables else not all(files):
        raise SystemExit(
            "Give either --tables, or all of --fastq, --fasta, --gff and --bed."
        )
    spark = build_session()
    with StagedRun(spark, options.out) as run:
        analyse(
            run,
            (
                Tables(spark, options.tables)
                if options.tables
                else FileProject(spark, *files, options.known_sites)
            ),
            settings,
        )
    for stage, action in run.actions.items():
        print(f"{stage:28} {action:8} {run.paths[stage]}")


def _handle_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    output_kwargs = (
        {"out_dir": options.out} if "out_dir" in signature(job).parameters else {}
    )
    job(build_session(), options.tables, **output_kwargs).write.parquet(
        f"{options.out}/result.parquet"
    )


def _handle_import(options: argparse.Namespace) -> None:
    core_regions = parse_bed(read_lines(build_session(), options.bed))
    import_delivery(
        options.folder, options.date, core_regions, options.out, options.ploidy
    )


def _handle_list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    options.command(options)
