import os

import duckdb
import pytest

from tallyho.session import local_session

LINE_TABLES = ["trip_lines", "page_lines", "category_lines", "train_lines", "test_lines", "search_queries", "stop_words"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4)


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con
