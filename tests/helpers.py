import collections
import datetime as dt
import decimal
import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def rows_of(df):
    return collections.Counter(tuple(normalise(v) for v in r) for r in df.collect())


def duck(data_dir: str, tables=("yellow_trips", "churn_accounts", "api_responses")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql: str):
    res = con.sql(sql)
    return res.columns, collections.Counter(tuple(normalise(v) for v in r) for r in res.fetchall())


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
