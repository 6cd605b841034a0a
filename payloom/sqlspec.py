"""DuckDB SQL reference implementations of the jobs, used as readable specs and independent checks.

Each job's statement is in the ``sql`` folder next to its code and reads the feeds as views of the
same name. It may also reference the CTEs in ``common_tables.sql`` and other jobs' results.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def common_tables() -> str:
    """Return the shared ``WITH`` clause that is prepended to every statement."""
    return (_PACKAGE_DIR / "common_tables.sql").read_text(encoding="utf-8")


def load_sql_statements() -> dict[str, str]:
    """Return the full SQL statement for every job that has one, keyed by job name."""
    common_ctes = common_tables()
    paths = sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))
    queries = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def build_statement(query: str) -> str:
        upstream_jobs = sorted(queries.keys() & re.findall(r"FROM (\w+)", query))
        upstream_ctes = "".join(
            f", {name} AS (\n{queries[name]})\n" for name in upstream_jobs
        )
        return f"{common_ctes}{upstream_ctes}SELECT * FROM (\n{query})"

    return {name: build_statement(query) for name, query in queries.items()}
