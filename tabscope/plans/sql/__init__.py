"""DuckDB SQL twins of the queries whose results SQL can state.

Each ``<query>.sql`` file reads the tables as views named after them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def load_oracle_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
