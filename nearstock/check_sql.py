"""DuckDB reference SQL for validating the built-in queries against a second engine.

Each statement lives in a ``sql`` directory next to the code it validates. Statements declare their
dependencies in a ``-- uses:`` directive and reference them as tables.
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


class SqlStatementRegistry:
    """Registry of the library's SQL statements and any found under ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = [Path(__file__).parent, *extra_dirs]
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        """Return a self-contained statement over the warehouse tables, with dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in self._steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> dict[str, str]:
        sql = self._files[name].read_text(encoding="utf-8")
        ctes = {}
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    ctes.update(self._steps(dependency.strip()))
        return {**ctes, name: sql}
