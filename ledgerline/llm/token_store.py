"""Token ids of a corpus in ORC files: run-length encoded, in document order, with Bloom filters."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import slices
from ledgerline.llm.tokens import WordEncoder, encoder

STORE_SCHEMA = "doc_id long, n_tokens long, part int, part_start long, ids array<int>"


def write_tokens(documents: DataFrame, path: str, vocabulary: str, end_id: int = 2, stripe_bytes: int = 64 << 20) -> None:
    """Encode each whole `text` and write its ids, `end_id` last, as ORC files in ascending `doc_id` order.

    ORC stores the ids run-length encoded in stripes, which Spark reads in parallel. Row indexes and
    a Bloom filter on `doc_id` let a reader skip the stripes and row groups that lack a document.
    Rows also say how many ids stand before them in their file part.

    Null and empty texts give `end_id` alone. Repeated rows and ids stay, side by side; a null
    `doc_id` comes first. Other columns are left out. An empty table gives an empty store.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = encoder(WordEncoder, vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = [x + end for x in tokenizer.encode([text or "" for text in rows.column("text").to_pylist()])]
                sizes = np.array([len(x) // 4 for x in ids], "i8")
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), pa.array(np.full(len(sizes), part, "i4")),
                     pa.array(start + bounds[:-1]), pa.ListArray.from_arrays(pa.array(bounds.astype("i4")), values)],
                    names=["doc_id", "n_tokens", "part", "part_start", "ids"])
                start += int(bounds[-1])

    keys = [F.col("doc_id").asc_nulls_first(), F.length("text")]
    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
     .mapInArrow(encode, STORE_SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", "1000").option("orc.stripe.size", str(stripe_bytes))
     .option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read a token store, or only some documents of it: `doc_id`, `start`, `n_tokens`, `ids`.

    `start` counts the ids of all documents before. It adds the totals of the parts before, one row
    a part, to the place within the part. A filter on `doc_id` reaches the ORC reader, which skips
    stripes by their indexes and Bloom filters.
    """
    store = spark.read.schema(STORE_SCHEMA).orc(path)
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy(F.col("part").alias("of")).agg(F.sum("n_tokens").alias("held"))
    parts = parts.select("of", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead"))
    if doc_ids is not None:
        store = store.where(F.col("doc_id").isin(*doc_ids))
    # One row a file part, so it is small enough to send, and the ids stay where they are read.
    return (store.join(F.broadcast(parts), F.col("part") == F.col("of"))
            .select("doc_id", (F.col("ahead") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace each row's `ids` by `ids_crc32`, the CRC-32 of the ids as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, bounds = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [batch.column(name) for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))
