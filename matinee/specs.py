"""Reference SQL queries that the tests use to verify job results.

If a job's result can be expressed in SQL, ``<job>.sql`` is stored next to the job's module. It
targets DuckDB, reads the extracts as views and favours clarity over scalability. An
``-- include <path>`` line inlines another SQL file, with the path relative to the package root.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from textwrap import indent

_INCLUDE_PATTERN = re.compile(r"^( *)-- include (\S+)$", re.MULTILINE)


def _get_spec_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"


def _expand_includes(sql_file: Traversable) -> str:
    sql = sql_file.read_text(encoding="utf-8").rstrip()
    return _INCLUDE_PATTERN.sub(
        lambda match: indent(_expand_includes(files("matinee") / match[2]), match[1]),
        sql,
    )


def has_spec(job: Callable) -> bool:
    """Return whether the job has a reference SQL file."""
    return _get_spec_file(job).is_file()


def load_spec_sql(job: Callable) -> str:
    """Load the reference SQL for the job's default options, with includes expanded."""
    return _expand_includes(_get_spec_file(job))
