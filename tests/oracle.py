"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from menulogit.sources.tables import SCHEMAS

TABLES = [
    "menu_items", "respondents", "coefficients", "traffic_overrides", "price_scenarios",
    "scenario_availability", "pricing_policies", "ladder_rules", "price_groups", "product_metrics",
    "price_spectrum", "prior_runs",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def assert_same(spark_df, expected: pd.DataFrame, keys=None, rel=1e-6, abs_=1e-6):
    """Same columns, same rows (as multisets), floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    sort_cols = keys or cols

    def rows(df):
        recs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False)]
        idx = [cols.index(k) for k in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                                for x in (r[i] for i in idx)))
    for a, b in zip(rows(got), rows(expected)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, a, b)
            else:
                assert x == y or (x in (0, False) and y in (0, False)) or (x in (1, True) and y in (1, True)), (c, a, b)


def table(spark, name, rows):
    """An input table of rows given as dictionaries; columns left out are null."""
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])
