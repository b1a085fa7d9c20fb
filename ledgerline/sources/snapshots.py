"""A versioned balance table on plain Parquet.

Each publish writes a complete series to a hidden folder and renames it to
``<root>/version=N`` (partitioned inside by an account bucket), so a stopped
write neither shows nor uses up a version number. Versions are immutable: a write onto an existing version fails, and
older versions are never touched, which gives time travel by version number.
This suits a single writer; it is not a multi-writer transaction log.

A version can also hold only the accounts that changed (``accounts`` in
``write_version``): their whole series, and a list of them in ``_accounts``. All
other accounts are read from the version before, whose files it leaves alone.

Readers take the table as a DataFrame with a ``version`` column: either
``read_versions`` over a root folder, or any DataFrame of that shape.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.events import account_key
from ledgerline.functions.schema import BALANCE_COLUMNS, BALANCE_SCHEMA

VERSION = "version"
ACCOUNTS = "_accounts"
FOLDER_NAME = 120  # longest encoded account id that names a folder itself


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that is still free; the target's parent folder is made if need be."""
    fs, hsource = _fs(spark, source)
    _, htarget = _fs(spark, target)
    if fs.exists(htarget):
        raise FileExistsError(f"{target} exists")
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, but for hidden ones; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return sorted(x.getPath().getName() for x in found if x.isDirectory() and not x.getPath().getName().startswith("_"))


def hidden_path(root: str) -> str:
    """A fresh folder under ``root`` that readers skip, for data that is still being written."""
    return f"{root.rstrip('/')}/_writing-{uuid.uuid4().hex[:12]}"


def list_versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Version numbers under ``root``, listed through Hadoop's FileSystem.

    Only versions with a ``_SUCCESS`` marker count unless ``complete_only`` is
    false. Listing reads folder names, never data.
    """
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{VERSION}="):
            try:
                number = int(name.split("=", 1)[1])
            except ValueError:
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete_only or fs.exists(marker):
                found.append(number)
    return sorted(found)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """All complete versions as one DataFrame with a ``version`` column.

    Read with an explicit schema so partition values are never re-typed.
    """
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    frames = [read_version(spark, root, v).withColumn(VERSION, F.lit(v)) for v in versions]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest(table: DataFrame) -> DataFrame:
    """Rows of the newest version, without the version column."""
    newest = table.select(F.max(VERSION)).scalar()
    return table.where(F.col(VERSION) == newest).select(*BALANCE_COLUMNS)


def as_of(table: DataFrame, version: int) -> DataFrame:
    """Rows of one version (time travel). A version that does not exist is an error.

    The existence check is a one-row probe pushed down to the version filter,
    so asking for a missing version raises instead of yielding nothing.
    """
    rows = table.where(F.col(VERSION) == version)
    if not rows.limit(1).collect():
        raise LookupError(f"balance table has no version {version}")
    return rows.select(*BALANCE_COLUMNS)


def version_folders(spark: SparkSession, root: str, version: int) -> list[str]:
    """The folders that make up a complete version, the newest first; a missing version is an error."""
    versions = list_versions(spark, root)
    if version not in versions:
        raise FileNotFoundError(f"balance table under {root} has no complete version {version}")
    folders = []
    for number in reversed(versions[:versions.index(version) + 1]):
        folders.append(f"{root.rstrip('/')}/{VERSION}={number}")
        if not exists(spark, f"{folders[-1]}/{ACCOUNTS}"):
            break
    return folders


def read_folders(spark: SparkSession, folders: list[str], extra: tuple[T.StructField, ...] = ()) -> DataFrame:
    """The balance series that lies in ``folders``: every account as the newest folder that lists it has it.

    The last folder is a whole version. ``extra`` are stored columns to read besides the six.
    """
    schema = T.StructType([*BALANCE_SCHEMA.fields, *extra])
    read = lambda path: spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if len(folders) == 1:
        return read(folders[0])
    rows, listed = None, None
    for age, path in enumerate(folders):
        part = read(path).withColumn("_age", F.lit(age))
        rows = part if rows is None else rows.unionByName(part)
        if path != folders[-1]:
            names = spark.read.schema("_ak string").parquet(f"{path}/{ACCOUNTS}/listed").withColumn("_in", F.lit(age))
            listed = names if listed is None else listed.unionByName(names)
    newest = listed.groupBy("_ak").agg(F.min("_in").alias("_in"))
    return (rows.withColumn("_ak", account_key("accountId")).join(newest, "_ak", "left")
            .where(F.col("_age") == F.coalesce("_in", F.lit(len(folders) - 1))).select(*schema.fieldNames()))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Read one complete stored version; a missing or incomplete version is an error."""
    return read_folders(spark, version_folders(spark, root, version))


def history(table: DataFrame) -> DataFrame:
    """One row per version: its row count and number of distinct non-null accounts."""
    per = (table.groupBy(VERSION, "accountId").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy(VERSION).agg(F.sum("_n").alias("rowCount"), F.count("accountId").alias("accounts")))
    return per.select(F.col(VERSION).cast("int"), F.col("rowCount").cast("long"),
                      F.col("accounts").cast("long")).orderBy(VERSION)


def _type_name(dtype) -> str:
    return dtype.simpleString()


def schema_check(table_schema, candidate: DataFrame, spark: SparkSession) -> DataFrame:
    """Compare a candidate's columns and types with the table's, by exact name.

    One row per column found in either side; ``ok`` when both have it with
    the same type. ``table_schema`` is a StructType or a DataFrame whose
    columns other than ``version`` define the table.
    """
    fields = table_schema.schema.fields if isinstance(table_schema, DataFrame) else table_schema.fields
    table_types = {f.name: _type_name(f.dataType) for f in fields if f.name != VERSION}
    cand_types = {f.name: _type_name(f.dataType) for f in candidate.schema.fields}
    names = list(table_types) + [n for n in cand_types if n not in table_types]
    rows = [(n, table_types.get(n), cand_types.get(n),
             n in table_types and n in cand_types and table_types[n] == cand_types[n]) for n in names]
    return spark.createDataFrame(rows, "columnName string, tableType string, candidateType string, ok boolean")


class SchemaMismatch(ValueError):
    """A candidate series does not have the table's columns and types."""


def require_schema(table_schema, candidate: DataFrame) -> None:
    """Raise SchemaMismatch unless every column matches by name and type."""
    fields = table_schema.schema.fields if isinstance(table_schema, DataFrame) else table_schema.fields
    table_types = {f.name: _type_name(f.dataType) for f in fields if f.name != VERSION}
    cand_types = {f.name: _type_name(f.dataType) for f in candidate.schema.fields}
    if table_types != cand_types:
        raise SchemaMismatch(f"candidate columns {cand_types} differ from table columns {table_types}")


def conform_balances(df: DataFrame) -> DataFrame:
    """Take the six balance columns by name and cast them to the balance schema.

    Fails when a column is missing or cannot take its type; extra columns are
    dropped.
    """
    return df.select(*BALANCE_COLUMNS).to(BALANCE_SCHEMA)


def account_bucket(buckets: int):
    """The storage bucket of an account: a stable hash, null accounts in their own bucket."""
    return F.when(F.col("accountId").isNull(), F.lit(-1)).otherwise(
        F.pmod(F.xxhash64("accountId"), F.lit(buckets))).cast("int")


def account_folder(account: Column) -> Column:
    """The folder value of an account in the ``account`` layout; no two accounts share one.

    ``null`` for the null account, else ``id-`` and the URL-encoded id, or its SHA-256 where that would
    be too long for a file name. Upper and lower case, spaces and leading zeros stay apart.
    """
    encoded = F.url_encode(account)
    return (F.when(account.isNull(), F.lit("null"))
            .when(F.length(encoded) <= FOLDER_NAME, F.concat(F.lit("id-"), encoded))
            .otherwise(F.concat(F.lit("sha256-"), F.sha2(account, 256))))


def read_account(spark: SparkSession, root: str, version: int, account: str | None) -> DataFrame:
    """One account's rows of a version in the ``account`` layout, reading no other folder than its own."""
    folders = version_folders(spark, root, version)
    name = spark.range(1).select(account_folder(F.lit(account).cast("string"))).first()[0]
    path = f"{folders[0]}/account={_partition_name(spark, name)}"
    if not exists(spark, path):
        return spark.createDataFrame([], BALANCE_SCHEMA)
    return spark.read.schema(BALANCE_SCHEMA).parquet(path)


def _partition_name(spark: SparkSession, value: str) -> str:
    """A partition value as Spark writes it in folder names."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)


def write_version(spark: SparkSession, series: DataFrame, root: str, buckets: int = 64,
                  extra_columns: tuple[str, ...] = (), layout: str = "bucket", accounts: DataFrame | None = None) -> str:
    """Write ``series`` to a hidden folder under ``root``, ready to become a version; return its path.

    The schema must match BALANCE_SCHEMA (checked first); ``extra_columns``
    (such as the ledger position ``seq``) are stored after the six.
    ``layout="bucket"`` (the default) partitions the version by a hash bucket
    of the account, so every account's rows sit in one bucket folder and the
    folder count stays fixed; ``layout="account"`` writes one folder per
    account, for consumers that read single accounts. Files are sorted by
    account. Spark sizes the write tasks by the data, so a large account or bucket is written by
    several tasks. With ``accounts`` (their keys as ``_ak``), the version holds only these
    accounts, in the ``bucket`` layout; ``series`` has all their rows.
    """
    require_schema(BALANCE_SCHEMA, series.select(*[c for c in series.columns if c not in extra_columns]))
    if layout not in ("bucket", "account"):
        raise ValueError(f"unknown layout {layout!r}")
    folder, value = ("bucket", account_bucket(buckets)) if layout == "bucket" else ("account", account_folder(F.col("accountId")))
    rows = series.select(*BALANCE_COLUMNS, *extra_columns).withColumn(folder, value)
    order = dict.fromkeys([folder, "accountId", *(extra_columns or ("ts",))])
    written = hidden_path(root)
    rows.hint("rebalance", folder).sortWithinPartitions(*order).write.partitionBy(folder).parquet(written)
    if accounts is not None:
        accounts.select("_ak").write.parquet(f"{written}/{ACCOUNTS}/listed")
    return written


def write_changes(spark: SparkSession, series: DataFrame, accounts: DataFrame, root: str, buckets: int = 64,
                  most_folders: int = 10) -> list[str]:
    """Write the new series of some ``accounts``, ready to become the next version on top of the newest.

    Returns the folders that the version is made of, the one just written first. One of more than
    ``most_folders`` folders is written whole instead, so that reading stays cheap.
    """
    below = version_folders(spark, root, list_versions(spark, root)[-1])
    extra = tuple(field for field in series.schema if field.name not in BALANCE_COLUMNS)
    names = tuple(field.name for field in extra)
    if len(below) < most_folders:
        return [write_version(spark, series, root, buckets, names, accounts=accounts), *below]
    kept = read_folders(spark, below, extra).withColumn("_ak", account_key("accountId")).join(accounts, "_ak", "left_anti").drop("_ak")
    return [write_version(spark, kept.unionByName(series), root, buckets, names)]


def next_version(spark: SparkSession, root: str) -> int:
    """One more than the highest version folder, complete or not."""
    return max(list_versions(spark, root, complete_only=False), default=-1) + 1


def publish(spark: SparkSession, series: DataFrame, root: str, buckets: int = 64,
            version: int | None = None, extra_columns: tuple[str, ...] = (),
            layout: str = "bucket", accounts: DataFrame | None = None) -> int:
    """Write ``series`` as the next version under ``root`` and return its number (see ``write_version``).

    The version becomes visible only when all of it is written. Writing onto an
    existing version number, complete or not, fails.
    """
    version = next_version(spark, root) if version is None else version
    target = f"{root.rstrip('/')}/{VERSION}={version}"
    if exists(spark, target):
        raise FileExistsError(f"{target} exists")
    move(spark, write_version(spark, series, root, buckets, extra_columns, layout, accounts), target)
    return version


def account_summary(series: DataFrame) -> DataFrame:
    """Per account of one version: its rows, latest time, closing and lowest balance; null is an account too."""
    return series.groupBy("accountId").agg(
        F.count("*").alias("rowCount"), F.max("ts").alias("lastTs"), F.sum("delta").cast("decimal(38,2)").alias("closingBalance"),
        F.min("runningBalance").alias("lowestBalance"))


def diff(table: DataFrame, from_version: int, to_version: int) -> DataFrame:
    """Rows added and removed between two versions, compared as multisets.

    Rows are compared on all six columns with nulls equal (grouping treats
    nulls as equal). Identical rows are counted per side first, so repeated
    rows never pile up.
    """
    counted = (table.where(F.col(VERSION).isin(from_version, to_version))
               .groupBy(*BALANCE_COLUMNS)
               .agg(F.count(F.when(F.col(VERSION) == from_version, 1)).alias("_a"),
                    F.count(F.when(F.col(VERSION) == to_version, 1)).alias("_b")))
    change = F.when(F.col("_b") > F.col("_a"), F.lit("added")).otherwise(F.lit("removed"))
    return (counted.where(F.col("_a") != F.col("_b"))
            .select(*BALANCE_COLUMNS, change.alias("change"), F.abs(F.col("_b") - F.col("_a")).cast("long").alias("copies")))


def changed_accounts(table: DataFrame) -> DataFrame:
    """Per version v with a version v-1, the accounts whose rows changed since v-1.

    Each row is counted per (version, row) and also attributed to the next
    version as its "before" side, so one aggregate compares every adjacent
    pair of versions as multisets. Null accounts count as one account.
    """
    versions = table.select(VERSION).distinct()
    counted = table.groupBy(VERSION, *BALANCE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    after = counted.select(F.col(VERSION).alias("v"), *BALANCE_COLUMNS, F.lit(0).cast("long").alias("_b"), F.col("_n").alias("_a"))
    before = counted.select((F.col(VERSION) + 1).alias("v"), *BALANCE_COLUMNS, F.col("_n").alias("_b"), F.lit(0).cast("long").alias("_a"))
    both = after.unionByName(before).join(
        versions.select(F.col(VERSION).alias("v")), "v", "left_semi").join(
        versions.select((F.col(VERSION) + 1).alias("v")), "v", "left_semi")
    per_row = both.groupBy("v", *BALANCE_COLUMNS).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    per_acct = per_row.groupBy("v", "accountId").agg(
        F.sum("_b").alias("rowsBefore"), F.sum("_a").alias("rowsAfter"),
        F.max((F.col("_a") != F.col("_b")).cast("int")).alias("_changed"))
    return (per_acct.where(F.col("_changed") == 1)
            .select(F.col("v").cast("int").alias(VERSION), "accountId",
                    F.col("rowsBefore").cast("long"), F.col("rowsAfter").cast("long")))
