"""Reference implementations of the queries in plain DuckDB SQL, not designed for scale.

Each file is one ``SELECT`` that references landing tables and other files by name. The tests
compare each Spark query's output with that of the SQL file of the same name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_definitions() -> dict[str, str]:
    sql_paths = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8").strip()
        for path in sql_paths
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    references = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_definitions()[name])
    dependencies = (
        dep
        for ref in references
        if ref in _load_definitions()
        for dep in _resolve_dependencies(ref)
    )
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_definitions()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
