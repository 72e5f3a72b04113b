"""Registry of jobs and the SQL definitions of their results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame

from patentloom import plans

Job = Callable[..., DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return all jobs, grouped by the name of the package that exports them."""
    module_names = [
        f"plans.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    ] + ["streaming"]
    modules = {
        name.rpartition(".")[2]: importlib.import_module(f"patentloom.{name}")
        for name in module_names
    }
    return {
        subject: {name: getattr(module, name) for name in module.__all__}
        for subject, module in modules.items()
    }


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for subject_jobs in jobs_by_subject().values()
        for name, job in subject_jobs.items()
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the package, keyed by result name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_sql(name: str) -> str:
    """Build a single DuckDB query that computes the named result from the input tables.

    Each file declares its dependencies in a ``-- uses: a, b`` line; they are included as CTEs.
    """
    definitions = sql_definitions()
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        deps[current] = [
            dep
            for line in _USES_PATTERN.findall(definitions[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions[cte].strip()}\n)"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
