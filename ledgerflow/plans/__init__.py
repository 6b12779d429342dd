"""Named jobs: each is a function of (spark, base folder) returning a DataFrame.

Modules group the jobs by subject: ``alerts``, ``users``, ``balances``,
``reports``, ``graph``, ``ingest`` and ``topics``; ``pipelines`` starts the long-running
streams on stable folders. The ``sql`` folder holds, for some
jobs, a DuckDB statement of the same result over the raw tables; the tests
compare each job with it.
"""

from __future__ import annotations

from importlib import resources

JOB_MODULES = ("alerts", "balances", "reports", "graph", "ingest",)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over the tables registered as views by name."""
    folder = resources.files(__name__) / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}


def job(name: str):
    """The job function called ``name``."""
    from importlib import import_module
    for m in JOB_MODULES:
        mod = import_module(f"{__name__}.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
