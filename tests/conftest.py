"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB checker."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from pulse.session import build_session

TABLES = ["tweets", "user_profiles", "districts", "toot_records", "poll_records", "corpus_lines",
          "flight_states", "h_reserva", "d_hotel", "d_pais", "d_regimen", "d_tipo_habitacion"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pulse-tests-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="pulse-tests",
                            extra={"spark.checkpoint.dir": scratch})
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def duck_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return _norm(pd.Timestamp(v))
    if isinstance(v, bytearray):
        return bytes(v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None
                         for x in rec))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(pd.Timestamp(x) if hasattr(x, "isoformat") and not isinstance(x, str)
                        and x.__class__.__name__ == "datetime" else x) for x in r)
            for r in df.collect()]


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    """Spark result equals the DuckDB one as a multiset of rows (or a list if ordered)."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns,
                                                              list(expected.columns))
    got = spark_rows(spark_df)
    want = rows_of(expected)
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
