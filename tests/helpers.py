import datetime as dt
import decimal
from pathlib import Path

import duckdb

def norm(v):
    if v is None:
        return "NULL"
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return str(v)


def canon(rows):
    return sorted(tuple(norm(x) for x in r) for r in rows)


def duck(folder, sql):
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
