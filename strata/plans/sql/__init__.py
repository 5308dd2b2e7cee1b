"""DuckDB SQL stating what a job returns, one file per job, over views named like the source tables.

The statements are the tests' independent statement of each job's result; they are
not used to run the jobs.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text().strip()


def expected_sql(name: str) -> str:
    """The SQL of the job `name` (the file `<name>.sql` next to this module), with the shared blocks
    that it names as {{block}} spliced in."""
    text = _read(name)
    while blocks := set(re.findall(r"\{\{(\w+)\}\}", text)):
        for block in blocks:
            text = text.replace("{{" + block + "}}", _read(f"_{block}"))
    return text


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
