"""Discover jobs that have reference SQL: ``x_sql.NAME`` is the query for job ``x.name``."""

import importlib
import pkgutil
from collections.abc import Callable
from itertools import chain

from kpiloom import plans, streaming


def collect_jobs_with_sql() -> dict[str, tuple[Callable, str]]:
    jobs_with_sql = {}
    packages = (
        pkgutil.iter_modules(p.__path__, f"{p.__name__}.") for p in (plans, streaming)
    )
    for module in chain(*packages):
        if module.name.endswith("_sql") and not module.name.endswith(".shared_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                job = getattr(job_module, name.lower(), None)
                if (
                    name.isupper()
                    and getattr(job, "__module__", None) == job_module.__name__
                ):
                    jobs_with_sql[job.__name__] = (job, sql)
    return jobs_with_sql
