"""Job registry and the reference SQL that defines each job's expected output."""

import inspect
import sys
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
_JOB_MODULES = {
    "plans.retention": ("jobs", "reports", "steps"),
    "plans.content": ("jobs", "reports", "steps"),
    "plans.activity": ("reports", "forecasts", "steps"),
    "plans.access": ("jobs", "reports", "steps"),
    "plans.identity": ("jobs", "reports", "steps"),
    "plans.leaks": ("jobs", "reports", "steps"),
    "plans.invitations": ("jobs", "reports", "steps"),
    "plans.devices": ("jobs", "reports", "steps"),
    "plans.ingest": ("loaders", "jobs", "reports"),
    "plans.operations": ("governance", "recovery", "erasure", "steps"),
    "streaming": ("jobs",),
}


def load_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package, module_names in _JOB_MODULES.items():
        for module in (
            import_module(f"stewardry.{package}.{name}") for name in module_names
        ):
            jobs |= {
                name: member
                for name, member in vars(module).items()
                if inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            }
    return jobs


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def prepend_shared_sql(query: str) -> str:
    """Prepend the shared definitions in ``terms.sql`` to make a DuckDB query self-contained."""
    shared_sql = (resources.files("stewardry.plans") / "terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query}\n)"


def read_job_sql(job: Job) -> str | None:
    """Read ``sql/<job name>.sql`` from the job's package, or return None if it is missing."""
    package = sys.modules[job.__module__].__package__
    sql_path = (
        resources.files(package) / "sql" / f"{job.__name__}.sql" if package else None
    )
    return (
        sql_path.read_text(encoding="utf-8")
        if sql_path and sql_path.is_file()
        else None
    )


def get_expected_sql(job: Job) -> str | None:
    """Return DuckDB SQL for the job's default output, or None if it has no fixed result."""
    query = read_job_sql(job)
    return query and prepend_shared_sql(query)
