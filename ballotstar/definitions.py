"""Reference SQL definitions of the queries, which serve as executable documentation.

Each ``sql/<name>.sql`` next to a query's code defines its expected result in the DuckDB dialect,
without regard for performance. The tests validate the Spark jobs against these definitions. A
statement declares its dependencies with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in this package and ``extra_dirs``, keyed by definition name."""
    search_dirs = (_PACKAGE_DIR, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.glob("**/sql/*.sql")
    }


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the SQL for ``name``, with its dependencies included as CTEs.

    The statement reads from views named after the input tables.
    """
    files = find_definition_files(*extra_dirs)
    statements = {}

    def add_with_dependencies(definition_name: str) -> None:
        sql = files[definition_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(definition_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
