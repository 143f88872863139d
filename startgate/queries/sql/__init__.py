"""DuckDB SQL reference implementations of the exact queries, used to verify the Spark jobs independently.

A SQL file declares its dependencies on its first line: ``-- uses: deduplicate_results``.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = (
        text.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        if text.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return {
        cte_name: sql
        for dependency in dependencies
        for cte_name, sql in _resolve_dependencies(dependency.strip()).items()
    } | {name: text}


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
