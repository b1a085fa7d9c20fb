"""The versioned balance table: publish, read back, time travel, history and diffs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.schema import BALANCE_SCHEMA
from ledgerline.sources import snapshots

D = Decimal
T = dt.datetime(2024, 3, 1)
# Balance rows made up for the test.
V0 = [("a", T, T.date(), "AccountCreated", D("10.00"), D("10.00")),
      ("b", None, None, "AccountDebited", D("-5.00"), D("-5.00")),
      (None, T, T.date(), "AccountCredited", D("1.00"), D("1.00"))]
V1 = V0[:2] + [("a", T, T.date(), "AccountDebited", D("-3.00"), D("7.00"))]


@pytest.fixture()
def table_root(spark, scratch):
    root = f"{scratch}/balances"
    snapshots.publish(spark, spark.createDataFrame(V0, BALANCE_SCHEMA), root, buckets=4)
    snapshots.publish(spark, spark.createDataFrame(V1, BALANCE_SCHEMA), root, buckets=4)
    return root


def test_round_trip_and_time_travel(spark, table_root):
    assert snapshots.list_versions(spark, table_root) == [0, 1]
    table = snapshots.read_versions(spark, table_root)
    assert sorted(map(tuple, snapshots.latest(table).collect()), key=str) == sorted(V1, key=str)
    assert sorted(map(tuple, snapshots.as_of(table, 0).collect()), key=str) == sorted(V0, key=str)
    assert sorted(map(tuple, snapshots.read_version(spark, table_root, 0).collect()), key=str) == sorted(V0, key=str)
    with pytest.raises(Exception, match="no version 7"):
        snapshots.as_of(table, 7).collect()
    with pytest.raises(FileNotFoundError):
        snapshots.read_version(spark, table_root, 7)


def test_existing_version_is_never_overwritten(spark, table_root):
    with pytest.raises(Exception):
        snapshots.publish(spark, spark.createDataFrame(V0, BALANCE_SCHEMA), table_root, version=1)
    assert sorted(map(tuple, snapshots.read_version(spark, table_root, 1).collect()), key=str) == sorted(V1, key=str)


def test_incomplete_version_is_ignored(spark, table_root):
    spark.createDataFrame(V0, BALANCE_SCHEMA).write.parquet(f"{table_root}/version=2")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table_root}/version=2/_SUCCESS")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    assert snapshots.list_versions(spark, table_root) == [0, 1]
    assert snapshots.publish(spark, spark.createDataFrame(V0, BALANCE_SCHEMA), table_root) == 3


def test_stopped_publish_uses_up_no_version(spark, table_root):
    spark.createDataFrame(V0, BALANCE_SCHEMA).write.parquet(snapshots.hidden_path(table_root))
    assert snapshots.list_versions(spark, table_root, complete_only=False) == [0, 1]
    assert snapshots.publish(spark, spark.createDataFrame(V0, BALANCE_SCHEMA), table_root) == 2


def test_history_diff_and_changed_accounts(spark, table_root):
    table = snapshots.read_versions(spark, table_root)
    assert [tuple(r) for r in snapshots.history(table).collect()] == [(0, 3, 2), (1, 3, 2)]
    changes = {(r.accountId, r.change, r.copies) for r in snapshots.diff(table, 0, 1).collect()}
    assert changes == {(None, "removed", 1), ("a", "added", 1)}
    changed = {tuple(r) for r in snapshots.changed_accounts(table).collect()}
    assert changed == {(1, None, 1, 0), (1, "a", 1, 2)}


def test_schema_check(spark):
    candidate = spark.createDataFrame(V0, BALANCE_SCHEMA).withColumn("delta", F.col("delta").cast("double"))
    rows = {r.columnName: (r.tableType, r.candidateType, r.ok)
            for r in snapshots.schema_check(BALANCE_SCHEMA, candidate, spark).collect()}
    assert rows["delta"] == ("decimal(20,2)", "double", False)
    assert rows["ts"] == ("timestamp", "timestamp", True)
    with pytest.raises(snapshots.SchemaMismatch):
        snapshots.require_schema(BALANCE_SCHEMA, candidate)


def test_account_layout_keeps_every_id_apart(spark, scratch):
    """Account ids made up for the test: null, empty, equal but for case, spaces or zeros, and too long for a file name."""
    ids = [None, "", "a", "A", " a", "007", "7", "null", "__HIVE_DEFAULT_PARTITION__", "x/y=%1*?", "é 中", "l" * 400]
    rows = [(name, T, T.date(), "AccountCredited", D(i), D(i)) for i, name in enumerate(ids)] * 2
    version = snapshots.publish(spark, spark.createDataFrame(rows, BALANCE_SCHEMA), scratch, layout="account")
    assert sorted(map(tuple, snapshots.read_version(spark, scratch, version).collect()), key=str) == sorted(rows, key=str)
    assert len(snapshots.subfolders(spark, f"{scratch}/version={version}")) == len(ids)
    for i, name in enumerate(ids):
        own = snapshots.read_account(spark, scratch, version, name)
        assert [tuple(r) for r in own.collect()] == [rows[i]] * 2
        assert len({path.rsplit("/", 2)[1] for path in own.inputFiles()}) == 1
    assert snapshots.read_account(spark, scratch, version, "other").count() == 0
    summary = {r.accountId: (r.rowCount, r.closingBalance, r.lowestBalance) for r in
               snapshots.account_summary(snapshots.read_version(spark, scratch, version)).collect()}
    assert summary == {name: (2, D(2 * i), D(i)) for i, name in enumerate(ids)}


def test_versions_of_changed_accounts_stack_and_are_written_whole_in_time(spark, scratch):
    series = lambda rows: spark.createDataFrame(rows, BALANCE_SCHEMA)
    snapshots.publish(spark, series(V0), scratch, buckets=2)
    for number in range(1, 6):
        changed = [(None, T, T.date(), "AccountCredited", D(number), D(number))] * number
        accounts = spark.createDataFrame([("0",), ("1b",)] if number == 3 else [("0",)], "_ak string")
        folders = snapshots.write_changes(spark, series(changed), accounts, scratch, buckets=2, most_folders=3)
        assert len(folders) == {1: 2, 2: 3, 3: 1, 4: 2, 5: 3}[number]
        snapshots.move(spark, folders[0], f"{scratch}/version={number}")
        expected = changed + (V0[:2] if number < 3 else V0[:1])
        assert sorted(map(tuple, snapshots.read_version(spark, scratch, number).collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, snapshots.read_version(spark, scratch, 0).collect()), key=str) == sorted(V0, key=str)


def test_conform_balances_casts_and_orders(spark):
    df = spark.createDataFrame(V0, BALANCE_SCHEMA).select("runningBalance", "delta", "eventType", "date", "ts",
                                                          "accountId", F.lit(1).alias("extra"))
    assert snapshots.conform_balances(df).schema == BALANCE_SCHEMA
