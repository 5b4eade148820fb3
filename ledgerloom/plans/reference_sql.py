"""Reference SQL of the queries whose result plain SQL can state, for DuckDB.

Each ``sql/<query>.sql`` file computes the same result as the Spark job of that name over the
source tables registered as views under their own names (user_docs, plan_history,
txn_history, cdc_metadata). They serve as independent checks of the jobs. A line
``-- include NAME`` stands for the text of ``sql/parts/NAME.sql``, or else of ``sql/NAME.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def _folder():
    return resources.files(__package__).joinpath("sql")


def _whole(text: str) -> str:
    def included(line: re.Match) -> str:
        part = _folder().joinpath("parts", f"{line[1]}.sql")
        return _whole((part if part.is_file() else _folder().joinpath(f"{line[1]}.sql")).read_text().rstrip())

    return re.sub(r"^-- include (\w+)$", included, text, flags=re.MULTILINE)


def reference_sql(name: str) -> str | None:
    path = _folder().joinpath(f"{name}.sql")
    return _whole(path.read_text()) if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    return {p.name[:-4]: _whole(p.read_text()) for p in _folder().iterdir() if p.name.endswith(".sql")}
