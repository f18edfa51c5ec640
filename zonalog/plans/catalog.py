"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zonalog.plans import archives, delivery, live, messages, people, publishing

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (publishing, messages, delivery, archives, live, people)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    return inspect.getdoc(JOBS[name]).partition("\n")[0]


def writes_output(name: str) -> bool:
    return "output" in inspect.signature(JOBS[name]).parameters
