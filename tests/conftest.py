import datetime
import math
import os
import tempfile

import duckdb
import pytest

from patent_spark.session import build_session

TABLES = (
    "patent", "inventor", "patent_inventor", "rawassignee", "geo_location", "cpc_current", "wipo",
    "patent_citation", "exam_record", "office_action", "search_hit", "name_score",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="patent_spark_tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g", "spark.sql.ansi.enabled": "true"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, columns):
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = con.sql(f"SELECT {cols} FROM ({sql}) AS q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, data_dir, sql):
    con = duck(data_dir)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
