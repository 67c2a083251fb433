"""DuckDB queries over views of the project tables. Each returns the same rows as the job of the same name."""

from importlib.resources import files


def load_job_sql(job: str) -> str:
    return files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_sql() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
