"""Single-node reference implementations of many of the jobs, written in DuckDB SQL.

Each query is named after its job and stored in the adjacent ``sql`` folder. The queries favor
clarity over scalability and are used to validate the jobs on small datasets.
"""

from importlib.resources import files

_JOB_PACKAGES = ("walkmatch.plans", "walkmatch.streaming")
_SHARED_TABLES_FILE = "_shared_tables.sql"


def load_statements() -> dict[str, str]:
    """Return self-contained queries keyed by job name. They read views named after the tables."""
    shared_sql = (files(_JOB_PACKAGES[0]) / "sql" / _SHARED_TABLES_FILE).read_text()
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text()})"
        for package in _JOB_PACKAGES
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql") and file.name != _SHARED_TABLES_FILE
    }
