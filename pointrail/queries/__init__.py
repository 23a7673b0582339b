"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` unless ``output`` is
given. For queries that can be expressed in plain SQL, ``sql/`` contains a DuckDB reference
implementation that the tests compare against.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{(\w+)\}")


def load_plain_sql(name: str) -> str:
    """Load a query's DuckDB SQL, expanding each ``{part}`` from ``sql/parts/part.sql``."""
    sql = (
        resources.files(__name__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(lambda match: load_plain_sql(f"parts/{match[1]}"), sql)


def has_plain_sql(name: str) -> bool:
    """Return whether a query has a reference SQL implementation."""
    return resources.files(__name__).joinpath(f"sql/{name}.sql").is_file()
