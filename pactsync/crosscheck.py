"""DuckDB reference queries for validating the Spark jobs that produce exact results.

The queries live in ``sql`` directories next to the jobs and read each table in a data directory
through a view of the same name. They favor readability over scalability.
"""

from __future__ import annotations

from importlib.resources import files

_JOB_PACKAGES = ("pactsync.plans", "pactsync.streaming")
_CTE_DIR = files("pactsync.plans") / "sql" / "steps"
_RECORDS_DIRECTIVE = "-- records:"


def prepend_ctes(query: str, records_sql: str = "SELECT * FROM report_rows") -> str:
    """Prepend the shared CTEs, such as ``clean`` and ``winners``, to a query.

    Their input is ``records_sql``, unless the query's first line is a directive listing the source
    CTEs, e.g. ``-- records: latin_files standard_files file_lines file_records``.
    """
    if query.startswith(_RECORDS_DIRECTIVE):
        cte_names = query.partition("\n")[0].removeprefix(_RECORDS_DIRECTIVE).split()
        source_ctes = list(map(_read_cte, cte_names))
    else:
        source_ctes = [f"records AS ({records_sql})"]
    ctes = [_read_cte("rules"), *source_ctes, _read_cte("cleaning")]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"


def _read_cte(name: str) -> str:
    return (_CTE_DIR / f"{name}.sql").read_text("utf-8").strip()


def load_reference_queries() -> dict[str, str]:
    """Load all reference queries, including shared CTEs, keyed by job function name."""
    return {
        entry.name.removesuffix(".sql"): prepend_ctes(entry.read_text("utf-8"))
        for package in _JOB_PACKAGES
        for entry in sorted(
            (files(package) / "sql").iterdir(), key=lambda entry: entry.name
        )
        if entry.name.endswith(".sql")
    }
