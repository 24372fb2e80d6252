"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` are written for clarity, not for scale, and share no logic with the Spark
code. The tests compare the two. A ``{name}`` placeholder expands to the statement of that name as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists. Queries that fit models or sample randomly have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining the statements it references."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
