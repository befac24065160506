"""Run a query over a table set and compare it with its DuckDB reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb

from quorum.plans import forum, jobs
from quorum.schema import ALL_TABLES
from quorum.streaming import jobs as streams
from quorum.streaming import trending

SQL_DIR = Path(forum.__file__).parent / "sql"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in (forum, jobs, streams, trending):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(rows):
    out = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def reference_rows(tables_dir: str, name: str):
    con = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(tables_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return _norm(con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall())


def query_rows(spark, tables_dir: str, name: str):
    return _norm(tuple(r) for r in job(name)(spark, tables_dir).collect())
