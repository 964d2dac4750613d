"""What the queries return, stated in plain DuckDB SQL with no thought for scale. The tests compare the two.

Each file in ``sql/`` is one SELECT named for what it computes. It may read the dataset's tables and, by name, the
other files; those in ``sql/shared/`` are steps that several statements use.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """A query's statement, complete with all that it builds on."""
    return with_dependencies(f"SELECT * FROM {name}")


def with_dependencies(select: str) -> str:
    """Put the files that a SELECT reads, directly or not, before it as common table expressions."""
    files = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
    steps: dict[str, str] = {}

    def include(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name in files and name not in steps:
                body = files[name].read_text()
                include(body)
                steps[name] = body

    include(select)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in steps.items())
        + f"\n{select}"
    )
