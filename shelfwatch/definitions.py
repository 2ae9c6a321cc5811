"""Reference SQL for each query, used to validate the Spark jobs on small datasets.

The statements are in the ``sql`` directory of each query's package. They run on DuckDB with the input tables as
views and are deliberately naive: one window covers an entire timeline, and intervals are compared pairwise.

A statement references another as ``$name`` and reads its report windows from the ``windows`` relation. That
relation defaults to the eight-week reporting calendar, unless a ``-- windows: <name>`` comment selects another
statement. The top-level statement's setting applies to all of its dependencies.
"""

import re
from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL statement with this name exists. Estimates and models have none under their own names."""
    return name in _FILES


def render_sql(name: str, windows: str | None = None) -> str:
    """Render a statement as self-contained SQL.

    To override the report windows, pass ``windows`` as a SELECT that returns date_from and date_to.
    """
    directive = re.search(
        r"^-- windows: (\w+)$", _FILES[name].read_text(), re.MULTILINE
    )
    ctes = {
        "windows": windows
        or _FILES[directive[1] if directive else "report_window"].read_text()
    }
    _add_with_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    template = Template(_FILES[name].read_text())
    for dependency in template.get_identifiers():
        if dependency not in ctes:
            _add_with_dependencies(dependency, ctes)
    ctes[name] = template.substitute(
        {dependency: dependency for dependency in template.get_identifiers()}
    )
