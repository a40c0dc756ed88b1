"""Plain SQL statements of what the named queries return with the default settings.

They lie in each package's `sql/` folder, are written for DuckDB over views named like the source
tables, and put clarity before speed. The jobs never run them; the tests compare the two. Inside a
statement,

    {{run_date}}                 is the run date,
    {{name}}                     is another statement, as a subquery,
    {{name on 2024-01-25}}       is that statement for another run date, and
    {{name before 2024-01-25}}   is that again, on the messages and reviews dated before that day.
"""

import re
from datetime import date
from pathlib import Path

from duewatch.config import PINNED_RUN
from duewatch.sources.catalog import EVENT_TIME_COLUMNS

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(
    r"\{\{(?P<name>\w+)(?: (?P<mode>on|before) (?P<day>[\d-]+))?\}\}"
)


def load_statement(name: str, run_date: date = PINNED_RUN.run_date) -> str:
    """The complete text of the statement with this name."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return render_template(path.read_text(encoding="utf-8"), run_date)
    raise KeyError(f"there is no SQL statement named {name!r}")


def render_template(template: str, run_date: date = PINNED_RUN.run_date) -> str:
    """Fill in the placeholders of a statement."""

    def fill(placeholder: re.Match) -> str:
        if placeholder["name"] == "run_date":
            return f"DATE '{run_date}'"
        day = date.fromisoformat(placeholder["day"]) if placeholder["day"] else run_date
        inner = load_statement(placeholder["name"], day)
        if placeholder["mode"] == "before":
            earlier = ", ".join(
                f"{table} AS (SELECT * FROM {table} WHERE {time} < DATE '{day}')"
                for table, time in EVENT_TIME_COLUMNS.items()
            )
            inner = f"WITH {earlier} SELECT * FROM (\n{inner})"
        return f"(\n{inner})"

    return _PLACEHOLDER.sub(fill, template)
