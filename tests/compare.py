"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables.

The Spark result travels as Arrow (typed, no per-row Python objects) and the
two row multisets are compared inside DuckDB with ``EXCEPT ALL`` both ways.
"""

from __future__ import annotations

import os

import duckdb

TABLES = ("user_behavior", "access_log", "ad_clicks", "marketing_events", "login_events",
          "order_events", "receipts", "app_signins")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _normalised(con, table: str) -> str:
    cols = con.sql(f"DESCRIBE {table}").fetchall()
    out = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT") or typ.startswith("DECIMAL"):
            out.append(f"round(CAST({q} AS DOUBLE), 9) AS {q}")
        elif typ.startswith("TIMESTAMP"):
            out.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        else:
            out.append(q)
    return f"SELECT {', '.join(out)} FROM {table}"


def assert_same_rows(spark_df, con, sql: str) -> int:
    got = spark_df.toArrow()
    con.register("got_arrow", got)
    con.execute("CREATE OR REPLACE TEMP TABLE got AS SELECT * FROM got_arrow")
    con.execute(f"CREATE OR REPLACE TEMP TABLE want AS {sql}")
    got_cols = [c.lower() for c in got.column_names]
    want_cols = [r[0].lower() for r in con.sql("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    g, w = _normalised(con, "got"), _normalised(con, "want")
    only_got = con.sql(f"({g}) EXCEPT ALL ({w})").limit(5).fetchall()
    only_want = con.sql(f"({w}) EXCEPT ALL ({g})").limit(5).fetchall()
    n_got = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.sql("SELECT count(*) FROM want").fetchall()[0][0]
    if only_got or only_want or n_got != n_want:
        raise AssertionError(f"rows differ: spark={n_got} sql={n_want}\n"
                             f" only in spark: {only_got}\n only in sql: {only_want}")
    return n_got
