"""Reference SQL that states what a report returns, for DuckDB.

Each ``<name>.sql`` file beside the report modules computes the report of
the same name over views named after the tables.  Tests run it with DuckDB
and compare the answer with the Spark job's.  ``{other}`` inside a file
inlines the reference SQL of ``other``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{([a-z0-9_]+)\}")


def reference_sql(name: str, folder: Path | str = _HERE) -> str:
    """The reference SQL of report ``name``, with includes expanded."""
    folder = Path(folder)
    text = (folder / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1), folder), text)


def reference_names(folder: Path | str = _HERE) -> list[str]:
    """Reports that have reference SQL in ``folder``."""
    return sorted(p.stem for p in Path(folder).glob("*.sql"))
