"""Link documents whose 64-bit SimHash fingerprints differ in few bits.

Of two fingerprints that differ in at most two bits, the upper halves differ in at most one, or else the
lower halves are equal. Each upper half is therefore indexed 32 times, every time with another bit left
out, and each lower half once as it is. Fingerprints that can link share such an entry and meet in an
equality join, which then compares all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.common import slices, stored
from ledgerline.llm.components import components

CROWD = 16  # fingerprints of one index entry that are compared with each other
HALF = 32
SEED = 42


def fingerprint(text: bytes | None, words: int = 3, most: int = 1 << 16) -> int:
    """SimHash of a text: a bit is 1 if over half of the hashes of its word shingles have it set.

    Shingles are runs of `words` words, repeats included; a shorter text is one shingle, and one
    without words has fingerprint 0. Hashes are counted `most` at a time, so long texts need no more memory.
    """
    own = text.lower().split() if text else []
    if not own:
        return 0
    shingles = map(b" ".join, zip(*(own[k:] for k in range(words)))) if len(own) >= words else iter([b" ".join(own)])
    count = max(len(own) - words + 1, 1)
    ones = np.zeros(64, "i8")
    for start in range(0, count, most):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED, min(most, count - start))), "<u8")
        ones += np.unpackbits(hashes.view("u1"), bitorder="little").reshape(-1, 64).sum(0, dtype="i8")
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """`doc_id` and `print`, the fingerprint as a signed number, of every row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                prints = np.array([fingerprint(text) for text in rows.column("text").to_pylist()], "u8").view("i8")
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints)], names=["doc_id", "print"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(describe, "doc_id long, print long")


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _upper(value: Column) -> Column:
    return F.shiftrightunsigned(value, HALF)


def _links(prints: DataFrame) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints that join all those within two bits of each other."""
    bit, own = F.col("bit"), F.col("print")
    variant = _upper(own).bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit)")))
    half = F.when(bit < HALF, variant).otherwise(own.bitwiseAND(F.lit(2 ** HALF - 1)))
    entries = (prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(HALF))).alias("bit"))
               .select((half + bit.cast("long") * F.lit(2 ** HALF)).alias("entry"), "bit", "print")
               .withColumn("members", F.count("*").over(Window.partitionBy("entry"))).where("members > 1"))

    few = entries.where(F.col("members") <= CROWD)
    one, other = few.select("entry", "bit", own.alias("a")), few.select("entry", own.alias("b"))
    upper = _differing(_upper(F.col("a")), _upper(F.col("b")))
    # Pairs with equal upper halves meet in all 32 entries of these; the first one is enough.
    once = (upper == 1) | ((upper == 0) & (bit == 0)) | ((upper == 2) & (bit == HALF))
    near = (one.join(other, "entry").where((F.col("a") < F.col("b")) & (_differing(F.col("a"), F.col("b")) <= 2) & once)
            .select("a", "b"))

    # Fingerprints within two bits of each other have a value in common that is at most one bit from
    # either. At most 65 values lie that close to any, so a crowd of any size falls into small groups.
    crowded = entries.where(F.col("members") > CROWD).select("print").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: own.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), k)))
    values = crowded.select("print", F.explode(F.concat(F.array(own), flips)).alias("value"))
    least = F.min("print").over(Window.partitionBy("value"))
    met = values.select(least.alias("a"), F.col("print").alias("b")).where("a != b").distinct()
    return near.unionByName(met)


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Group documents linked by fingerprints that differ in two bits or fewer: a row per document.

    Gives `doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest `doc_id`
    reachable over links, itself included. No link is lost:

    1. Documents with equal fingerprints go on as one.
    2. Fingerprints that share an index entry are compared in pairs where the entry is small.
    3. In a large entry, each one is linked to the least of those one bit away from a common value,
       which leaves the same groups without comparing all pairs.

    Needs `doc_id` and `text`; other columns are left out. Words are parted by ASCII white space, A-Z
    in lower case. Null, empty and blank texts have fingerprint zero and link like any other.
    Repeated rows stay, each with its row; a null `doc_id` never names a group unless all its rows are null.
    """
    rows = stored(fingerprints(documents), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = components(_links(prints.select("print")))
    member = prints.join(groups.select(F.col("node").alias("print"), "root"), "print", "left")
    member = stored(member.withColumn("root", F.coalesce("root", "print")), "fingerprint-members")
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    named = member.join(least, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
