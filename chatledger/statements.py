"""DuckDB reference queries that the tests compare job results against."""

import inspect
import re
from pathlib import Path

from chatledger.catalog import Job

# Macros available in the SQL files; $1 and $2 are argument placeholders.
_SQL_MACROS = {
    "instant": r"""CASE
        WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
            THEN try_cast($1 AS TIMESTAMP)
        WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', try_cast($1 AS TIMESTAMPTZ))
        END""",
    "amount": r"""CASE
        WHEN regexp_full_match($1, '-?\d{1,12}(\.\d\d?)?') THEN try_cast($1 AS DECIMAL(18, 2))
        END""",
    "email_domain": """CASE
        WHEN contains($1, '@') THEN split_part(split_part($1, '@', 2), '.com', 1)
        END""",
    "json_id": """CASE
        WHEN json_type($1 -> $2) IN ('BIGINT', 'UBIGINT') THEN try_cast($1 ->> $2 AS BIGINT)
        END""",
}


def load_duckdb_sql(job: Job) -> str | None:
    """Return the job's reference query over the raw tables, or None if it has no SQL equivalent.

    The query is read from the ``.sql`` file next to the job and may use the CTEs defined in
    ``model/relations.sql``.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_query(path.read_text()) if path.exists() else None


def expand_query(query: str) -> str:
    """Prepend the shared CTEs to a DuckDB query and expand the macros."""

    def expand_macro(call: re.Match) -> str:
        arguments = call[2].split(", ")
        return re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            _SQL_MACROS[call[1]],
        )

    relations = (Path(__file__).parent / "model" / "relations.sql").read_text()
    statement = f"{relations}SELECT * FROM (\n{query}\n)"
    return re.sub(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]+)\)", expand_macro, statement)
