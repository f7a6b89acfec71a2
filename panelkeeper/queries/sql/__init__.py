"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

Each ``<query>.sql`` is a direct, unoptimised definition that the tests compare with the Spark
job of the same name. Shared CTEs are defined in ``_terms.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    file_names = (
        entry.name for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        name.removesuffix(".sql") for name in file_names if not name.startswith("_")
    )


def with_shared_ctes(select: str) -> str:
    """Wrap ``select`` in a complete statement that defines the shared CTEs."""
    return f"{_read_sql('_terms')}SELECT * FROM (\n{select}\n)"


def load_statement(name: str) -> str:
    """Load the SQL for the named query, including the shared CTEs."""
    return with_shared_ctes(_read_sql(name))


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
