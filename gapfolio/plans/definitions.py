"""Load the reference SQL (DuckDB dialect) used to verify the results of the named queries.

A file can declare dependencies on its first line: ``-- uses: a, b = c`` exposes ``a.sql`` as the
CTE ``a`` and ``c.sql`` as ``b``. These shadow any table or later dependency with the same name.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def definition_files() -> dict[str, Path]:
    """Return the SQL file paths from all query packages, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def definition(source: str | Path) -> str:
    """Build one executable SQL statement from a definition name or file path, inlining dependencies as CTEs."""
    sql_files = definition_files()
    ctes: dict[str, str] = {}

    def load_sql(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        first_line, _, body = sql.partition("\n")
        if not first_line.startswith(_USES_PREFIX):
            return sql
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            cte_name, _, file_stem = (
                part.strip() for part in dependency.partition("=")
            )
            if cte_name not in ctes:
                ctes[cte_name] = load_sql(sql_files[file_stem or cte_name])
        return body

    main_query = load_sql(source if isinstance(source, Path) else sql_files[source])
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{body})"
        for cte_name, body in {**ctes, "result": main_query}.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM result"
