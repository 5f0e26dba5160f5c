"""Reference SQL in DuckDB's dialect, used to validate query results on small datasets.

Each domain keeps its files in its ``sql`` folder. A file can declare dependencies on others in that folder with
a directive such as ``-- uses: facts, readings``.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_sql(package: str, name: str, fallback: str | None = None) -> str:
    """Load ``<package>/sql/<name>.sql`` with its dependencies as CTEs, resolving missing files from ``fallback``."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = files(package) / "sql" / f"{cte_name}.sql"
        if fallback and not path.is_file():
            path = files(fallback) / "sql" / f"{cte_name}.sql"
        sql = path.read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
