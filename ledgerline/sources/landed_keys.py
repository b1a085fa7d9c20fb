"""The keys that landed lines really hold, whatever the fixed event schema knows of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.schema import EVENT_COLUMNS
from ledgerline.sources.events import judge_landed_lines


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), F.lit("null")).when(kind == "STRING", F.lit("string"))
            .when(kind == "BOOLEAN", F.lit("boolean")).when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.startswith("ARRAY"), F.lit("array")).otherwise(F.lit("number")))


def landed_keys(lines: DataFrame) -> DataFrame:
    """``sourceFile``, ``lineNo``, ``key`` and ``jsonType`` of every top-level key of the lines that are one JSON object.

    Escapes in keys are resolved. A key that a line repeats is listed each time. Lines with a repeated key
    inside a nested value need the session setting ``spark.sql.variant.allowDuplicateKeys``, which
    ``ledger_session`` makes; without it they are left out.
    """
    judged = judge_landed_lines(lines, "line", ("sourceFile", "lineNo"))
    objects = judged.where(~F.col("blank") & (F.coalesce("reason", F.lit("")) != "not_json"))
    entries = F.explode(F.map_entries(F.from_json("line", "map<string,variant>", {"allowSingleQuotes": "false"}))).alias("entry")
    return objects.select("sourceFile", "lineNo", entries).select(
        "sourceFile", "lineNo", F.col("entry.key").alias("key"), json_type(F.col("entry.value")).alias("jsonType"))


def landed_schema_drift(lines: DataFrame) -> DataFrame:
    """Per key and JSON type: how many lines hold it, in which first and last file, and whether the event schema has the key.

    A line counts once for a key and type, even if it repeats the key.
    """
    once = landed_keys(lines).groupBy("sourceFile", "lineNo", "key", "jsonType").agg(F.count("*").alias("_times"))
    return once.groupBy("key", "jsonType").agg(
        F.count("*").alias("lines"), F.min("sourceFile").alias("firstFile"), F.max("sourceFile").alias("lastFile"),
        F.any_value(F.col("key").isin(*EVENT_COLUMNS)).alias("inSchema"))
