"""Each report with a DuckDB SQL statement of its result matches DuckDB running it over the same tables."""

from pathlib import Path

import duckdb
import pytest

import ledgerline
from ledgerline.plans import tables
from tests.helpers import assert_same_rows

SQL_DIR = Path(ledgerline.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(tables, p.stem))
TABLES = ("ledger_events", "event_lines", "balance_history")


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(data_dir):
    return connect(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    return connect(data_dir / "odd")


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_sql(spark, data_dir, duck, name):
    expected = duck.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    actual = [tuple(r) for r in getattr(tables, name)(spark, str(data_dir / "sf0.01")).collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_sql_on_odd_rows(spark, data_dir, duck_odd, name):
    """The odd tables repeat rows and keys and add nulls everywhere."""
    expected = duck_odd.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    actual = [tuple(r) for r in getattr(tables, name)(spark, str(data_dir / "odd")).collect()]
    assert_same_rows(actual, expected)
