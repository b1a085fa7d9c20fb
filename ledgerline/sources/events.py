"""Reading the event log and landed JSON Lines with the fixed event schema.

The reader never infers a schema. In the tolerant (permissive) mode a line that
is not one JSON object becomes a row of nulls, a field whose value cannot take
its type becomes null on its own, unknown keys are ignored and blank lines
give no row. Event time ``ts`` is ``occurredAt`` read as an ISO-8601 instant
and ``date`` its UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.events import KNOWN_EVENT_TYPES
from ledgerline.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA
from ledgerline.functions.time import parse_instant, utc_date

MONEY_FIELDS = ("initialBalance", "amount")
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Every field is read as text first, so a value of the wrong type never spoils its line.
_TEXT_FIELDS = ", ".join(f"{name} string" for name in EVENT_COLUMNS) + ", _broken string"
# Text passes through double precision, so amounts are read once more as decimals.
_MONEY = ", ".join(f"{name} decimal(18,2)" for name in MONEY_FIELDS)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false"}


def with_event_time(events: DataFrame, fallback_to_ingestion: bool = False) -> DataFrame:
    """Add ``ts`` (timestamp) and ``date`` (its UTC day).

    With ``fallback_to_ingestion`` an event without a usable occurredAt is
    dated by ingestedAt instead; junk text falls back as well.
    """
    ts = parse_instant("occurredAt")
    if fallback_to_ingestion:
        ts = F.coalesce(ts, parse_instant("ingestedAt"))
    return events.withColumn("ts", ts).withColumn("date", utc_date("ts"))


def conform_events(df: DataFrame) -> DataFrame:
    """Select the seven event fields by name with their schema types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet event log and derive ``ts`` and ``date``."""
    return with_event_time(conform_events(spark.read.parquet(path)))


def read_event_files(spark: SparkSession, path: str | list[str], strict: bool = False,
                     fallback_to_ingestion: bool = False) -> DataFrame:
    """Read landed JSON Lines files (a file, folder or glob) with the fixed schema.

    Lines are read exactly as ``parse_event_lines`` reads them. ``strict`` fails
    the read on the first malformed line or wrongly typed value instead of
    tolerating it.
    """
    lines = spark.read.text(path)
    if strict:
        return parse_event_lines_strict(lines, "value", fallback_to_ingestion=fallback_to_ingestion)
    return parse_event_lines(lines, "value", fallback_to_ingestion=fallback_to_ingestion)


def _is_blank(line: Column) -> Column:
    return ~F.coalesce(line.rlike(r"\S"), F.lit(False))


def _is_one_object(line: Column, broken: Column) -> Column:
    """Whether a line holds one JSON object and nothing else.

    The JSON parser stops at the end of the first value. Put in an array, alone and before one more
    element, a lone value gives one and two elements; whatever follows it changes one of the counts.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]")))
    return F.coalesce(line.rlike(r"^\s*\{") & broken.isNull() & (alone == 1) & (followed == 2), F.lit(False))


def judge_landed_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                       fallback_to_ingestion: bool = False) -> DataFrame:
    """Every landed line, blank ones included, with its verdict.

    Gives ``keep``, the line, the parsed event fields, ``ts`` and ``date``, ``blank`` (empty,
    whitespace-only or null text, which gives no event) and ``reason``: the first that applies of
    not_json (not one JSON object), bad_value (a money field present but not a number that fits
    decimal(18,2)), unknown_type, no_account and no_time (occurredAt missing or not an instant);
    null for blank and accepted lines.
    """
    line = F.col(line_col)
    kept = list(dict.fromkeys([*keep, line_col]))
    raw = lines.select(*kept, _is_blank(line).alias("blank"), F.from_json(line, _TEXT_FIELDS, _JSON_OPTIONS).alias("_raw"),
                       F.from_json(line, _MONEY).alias("_money"))
    checked = raw.withColumn("_object", _is_one_object(line, F.col("_raw._broken")))
    fields = {name: F.when(F.col("_object"), F.col(f"_raw.{name}")) for name in EVENT_COLUMNS}
    for name in MONEY_FIELDS:
        fields[name] = F.when(fields[name].rlike(NUMBER), F.col(f"_money.{name}"))
    rows = checked.select(*kept, "blank", "_object", "_raw", *[field.alias(name) for name, field in fields.items()])
    bad_money = F.lit(False)
    for name in MONEY_FIELDS:
        bad_money = bad_money | (F.col(f"_raw.{name}").isNotNull() & F.col(name).isNull())
    kind = F.col("eventType")
    reason = (F.when(F.col("blank"), F.lit(None))
              .when(~F.col("_object"), F.lit("not_json"))
              .when(bad_money, F.lit("bad_value"))
              .when(kind.isNull() | ~kind.isin(*KNOWN_EVENT_TYPES), F.lit("unknown_type"))
              .when(F.col("accountId").isNull(), F.lit("no_account"))
              .when(parse_instant("occurredAt").isNull(), F.lit("no_time")))
    return with_event_time(rows.withColumn("reason", reason).drop("_object", "_raw"), fallback_to_ingestion)


def parse_event_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                      fallback_to_ingestion: bool = False) -> DataFrame:
    """Parse a DataFrame of landed JSON Lines text.

    Blank lines give no row; every other line gives exactly one row. ``keep``
    names columns of ``lines`` (such as the source file and line number) to
    carry along in front of the event fields.
    """
    judged = judge_landed_lines(lines, line_col, keep, fallback_to_ingestion)
    return judged.where(~F.col("blank")).select(*keep, *EVENT_COLUMNS, "ts", "date")


def parse_event_lines_strict(lines: DataFrame, line_col: str = "line", where: tuple[str, ...] = (),
                             fallback_to_ingestion: bool = False) -> DataFrame:
    """Parse landed lines and fail the job on the first malformed line.

    A line fails when it is not one JSON object or a money field holds a value
    that decimal(18,2) cannot take. The error names the line (using the
    ``where`` columns, such as file and line number, when given). Blank lines,
    missing or extra keys, JSON nulls and numbers in text fields are fine.
    """
    judged = judge_landed_lines(lines, line_col, where, fallback_to_ingestion).where(~F.col("blank"))
    label = F.concat_ws(":", *[F.col(c).cast("string") for c in where]) if where else F.col(line_col)
    error = F.raise_error(F.concat(F.lit("malformed event line "), label, F.lit(" ("), F.col("reason"), F.lit(")")))
    checked = judged.withColumn("_check", F.when(F.col("reason").isin("not_json", "bad_value"), error))
    return checked.where(F.col("_check").isNull()).select(*EVENT_COLUMNS, "ts", "date")


def split_landed_lines(lines: DataFrame, line_col: str = "line",
                       where: tuple[str, ...] = ("sourceFile", "lineNo")) -> tuple[DataFrame, DataFrame]:
    """Validate landed lines: (accepted events, rejected lines with one reason).

    Blank lines are skipped. Each line is judged on its own, so a repeated
    line is accepted or rejected every time it occurs.
    """
    judged = judge_landed_lines(lines, line_col, where).where(~F.col("blank"))
    accepted = judged.where(F.col("reason").isNull()).select(*where, *EVENT_COLUMNS, "ts", "date")
    rejected = judged.where(F.col("reason").isNotNull()).select(*where, line_col, "reason")
    return accepted, rejected
