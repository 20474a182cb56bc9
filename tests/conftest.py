import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """Folder of test tables; TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="taste-engine-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("taste-engine-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base_dir: str):
    """A DuckDB connection with the delivered tables of a folder registered as views."""
    con = duckdb.connect()
    for name in ("movies", "ratings", "links", "tags"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def normalize(value):
    """Comparable form of a result value: floats rounded, lists as tuples, dates and times as text."""
    import datetime

    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    return value


def rows_of(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
