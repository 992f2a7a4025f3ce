"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour clear correctness over performance: they cross join calls with stations.
They are the executable specification that the tests compare the Spark jobs against. `terms.sql` defines
the shared CTEs, and the `distance_km(a, b)` macro expands to the great-circle distance between two table
aliases that have `latitude` and `longitude` columns.
"""

from __future__ import annotations

import re
from importlib import resources

_SHARED_CTES_NAME = "terms"
_DISTANCE_TEMPLATE = (
    r"(2 * 6372.8 * asin(sqrt(least(1, greatest(0, pow(sin(radians(\2.latitude - \1.latitude) / 2), 2)"
    r" + pow(sin(radians(\2.longitude - \1.longitude) / 2), 2)"
    r" * cos(radians(\1.latitude)) * cos(radians(\2.latitude)))))))"
)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = [entry.name for entry in resources.files(__name__).iterdir()]
    return sorted(
        {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
        - {_SHARED_CTES_NAME}
    )


def load_statement(job_name: str) -> str:
    """Load a job's reference query as an executable SQL statement."""
    return with_shared_ctes(_read_sql_file(job_name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query` and expand the `distance_km` macro."""
    return re.sub(
        r"distance_km\((\w+), (\w+)\)",
        _DISTANCE_TEMPLATE,
        f"{_read_sql_file(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{query}\n)",
    )


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
