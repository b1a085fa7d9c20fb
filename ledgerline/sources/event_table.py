"""The table of ingested events, which also keeps the keys that the fixed event schema lacks.

Each ingest adds one folder of Parquet files and leaves earlier ones as they are. Keys outside the
schema lie in the map ``newKeys``, so one that turns up for the first time changes neither the table's
columns nor any file written before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.schema import EVENT_COLUMNS
from ledgerline.sources.datasets import write_version
from ledgerline.sources.events import judge_landed_lines
from ledgerline.sources.landed_keys import json_type
from ledgerline.sources.snapshots import VERSION, list_versions

LINE = ("sourceFile", "lineNo")
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _as_written(line: Column) -> Column:
    """The line with every number as a string that begins with the character 1, and every escape escaped once more.

    Spark's JSON parser resolves escapes and rewrites numbers (1E5 becomes 100000.0). It leaves these alone.
    """
    escaped = F.regexp_replace(line, r'\\(\\)|(\\)(?=")|\\', r"\\\\$1$1$2")
    return F.regexp_replace(escaped, rf'\G((?:[^"0-9-]++|{STRING})*+)(-?[0-9][0-9.eE+-]*+)', r'$1"\\u0001$2"')


def _nested_text(text: Column) -> Column:
    """The text of an object or array that the parser gives for a line changed by `_as_written`, as it was before."""
    return F.regexp_replace(F.regexp_replace(text, r'"\\u0001([^"]*)"', "$1"), r'\\\\(\\(?="))?', r"\\")


def _new_keys(line: Column) -> Column:
    """Map from each top-level key that the event schema lacks to its JSON type and its value as text."""
    # All three maps list the line's keys in the same order, repeated ones each time.
    parse = lambda text, kind: F.map_entries(F.from_json(text, f"map<string,{kind}>", {"allowSingleQuotes": "false"}))
    entries = F.arrays_zip(parse(line, "string").alias("plain"), parse(_as_written(line), "string").alias("written"),
                           F.transform(parse(line, "variant"), lambda e: json_type(e["value"])).alias("kind"))

    def entry(e: Column) -> Column:
        kind, written = e["kind"], e["written"]["value"]
        value = (F.when(kind == "number", F.ltrim(written, F.lit("\x01"))).when(kind.isin("object", "array"), _nested_text(written))
                 .when(kind != "null", e["plain"]["value"]))
        return F.struct(e["plain"]["key"].alias("key"), F.struct(kind.alias("jsonType"), value.alias("value")).alias("value"))

    new = F.filter(entries, lambda e: ~e["plain"]["key"].isin(*EVENT_COLUMNS))
    keys = F.transform(new, lambda e: e["plain"]["key"])
    last = F.filter(new, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["plain"]["key"]))
    return F.map_from_entries(F.transform(last, entry))


def events_with_new_keys(lines: DataFrame) -> DataFrame:
    """The events of landed lines (``sourceFile``, ``lineNo``, ``line``), with ``newKeys`` beside the event fields.

    Every line that is one JSON object gives a row, whatever its values; blank and broken lines give none.
    The last value of a repeated key counts. Text values have their escapes resolved, numbers and booleans
    are kept as written, objects and arrays likewise, without white space between their parts.
    """
    judged = judge_landed_lines(lines, "line", LINE)
    objects = judged.where(~F.col("blank") & (F.coalesce("reason", F.lit("")) != "not_json"))
    return objects.select(*LINE, *EVENT_COLUMNS, "ts", "date", _new_keys(F.col("line")).alias("newKeys"))


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """All events ingested so far."""
    return spark.read.parquet(*[f"{path.rstrip('/')}/{VERSION}={n}" for n in list_versions(spark, path)])


def ingest_with_new_keys(lines: DataFrame, path: str) -> DataFrame:
    """Add the events of landed files to the table at ``path`` and return the whole table.

    Files that the table already holds events of are left out, so a repeated run adds nothing. The new events
    appear at once, by a rename: a run stopped before leaves the table as it was. One writer at a time.
    """
    spark = lines.sparkSession
    if list_versions(spark, path):
        held = read_event_table(spark, path).select("sourceFile").distinct()
        lines = lines.join(held, "sourceFile", "left_anti")
    write_version(spark, events_with_new_keys(lines), path)
    return read_event_table(spark, path)


def new_key_values(events: DataFrame) -> DataFrame:
    """A row per event and key that the event schema lacks: ``sourceFile``, ``lineNo``, ``key``, ``jsonType``, ``value``."""
    return events.select(*LINE, F.explode("newKeys").alias("key", "_held")).select(*LINE, "key", "_held.jsonType", "_held.value")
