import datetime
import decimal
import math

import duckdb


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duckdb_rows(sql, tables_dir, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])
