"""What the corpus operators share: word patterns, durable intermediate tables and bounded batches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

#: White space is the ASCII space, tab, newline, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once a row, wherever the optimiser moves the expression.

    A helper column would not do: a filter on the result is pushed below it, and its steps are then
    put in place of their names, even inside the loop over an array's elements.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with as many underscores before it as it takes to differ from all columns of a frame."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def shared_path(spark: SparkSession, label: str) -> str:
    """A fresh path in the folder that driver and executors share.

    The folder is `spark.checkpoint.dir`. Only a local session may lack it: its executors run on
    the driver's machine, so a temporary folder there is shared as well.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, so that lost executors cost no rework."""
    path = shared_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 2 << 20):
    """Cut an Arrow batch into runs of rows whose texts hold about `most_bytes` at most."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)
