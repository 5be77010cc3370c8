import math

import duckdb

RAW = ("accounts", "account_users", "product_events", "subscriptions", "support_tickets", "subscription_history")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm_rows(rows, digits: int = 6):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
