"""Publishing datasets: as immutable versions, or several at once by one switch.

A versioned dataset lives at ``<path>/version=N`` and readers take the newest
complete version. Everything is written to a hidden folder first and appears by
a rename, so a job stopped midway never exposes a partial dataset.

``switch`` makes any number of written folders take their places together. It
first puts a record of all renames beside the datasets, in one step. Until then
nothing has changed; from then on the new set holds, since whoever comes next,
``finish_switch`` being the first thing that readers and writers call, carries
out what a stopped run has left undone.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.snapshots import (
    VERSION, exists, hidden_path, list_versions, move, next_version, read_text, subfolders, write_text,
)

SWITCH = "_switch"


def write_version(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write ``df`` as the next version of the dataset at ``path``; return its number."""
    version = next_version(spark, path)
    move(spark, _written(df, path, partition_by), f"{path.rstrip('/')}/{VERSION}={version}")
    return version


def switch(spark: SparkSession, root: str, moves: list[tuple[str | None, str]]) -> None:
    """Put every written folder in its place under ``root``, all or none of them.

    Each move names a written folder and its place, such as ``event-volume/date=2025-11-01``. What
    was there goes to ``<root>/_replaced``, which readers skip; None as the folder only takes it away.
    It is kept, since a running job may still read it; remove it when none does. One writer at a time.
    """
    finish_switch(spark, root)
    record = hidden_path(root)
    write_text(spark, record, json.dumps({"id": uuid.uuid4().hex[:12], "moves": moves}))
    move(spark, record, f"{root}/{SWITCH}")
    finish_switch(spark, root)


def finish_switch(spark: SparkSession, root: str) -> None:
    """Carry out the renames of a switch that are still to do, if there are any."""
    if not exists(spark, f"{root}/{SWITCH}"):
        return
    record = json.loads(read_text(spark, f"{root}/{SWITCH}"))
    kept = f"{root}/_replaced/{record['id']}"
    for written, place in record["moves"]:
        target, old = f"{root}/{place}", f"{kept}/{place}"
        if written is None or exists(spark, written):
            if exists(spark, target) and not exists(spark, old):
                move(spark, target, old)
            if written:
                move(spark, written, target)
    move(spark, f"{root}/{SWITCH}", f"{kept}/{SWITCH}")


def partition_moves(spark: SparkSession, written: str, name: str) -> list[tuple[str, str]]:
    """Moves that put each partition folder of a written dataset into the dataset ``name``."""
    return [(f"{written}/{folder}", f"{name}/{folder}") for folder in subfolders(spark, written)]


def _written(df: DataFrame, root: str, partition_by: str | None) -> str:
    path = hidden_path(root)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a dataset."""
    versions = list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{VERSION}={versions[-1]}")
