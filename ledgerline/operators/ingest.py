"""Operating the ingest of landed JSON Lines files.

``landed_file_inventory`` accounts for every line of a landed batch, file by
file: how many lines it had, how many were blank, accepted as events or
rejected (and why), and the event-time range of what it delivered. Operators
use it to spot a truncated or foreign file before its events reach the
reports. It is one grouped pass over the lines; the per-file counters are
combined map-side, so a file holding a large share of the batch does not
load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.events import judge_landed_lines

# The reject reasons of the line validator, with the report column of each.
REASON_COLUMNS = (("not_json", "notJson"), ("bad_value", "badValue"), ("unknown_type", "unknownType"),
                  ("no_account", "noAccount"), ("no_time", "noTime"))


def landed_file_inventory(lines: DataFrame, line_col: str = "line", file_col: str = "sourceFile",
                          line_no_col: str = "lineNo") -> DataFrame:
    """Per landed file: line counts by verdict and the accepted events' time range.

    Columns: the file, lines, maxLineNo (lines fewer than maxLineNo means
    missing line numbers), blankLines, acceptedEvents, rejectedLines, one
    count per reject reason, firstEventAt and lastEventAt (over accepted
    events), sorted by file. lines = blankLines + acceptedEvents +
    rejectedLines, and the reason counts add up to rejectedLines.
    """
    judged = judge_landed_lines(lines, line_col, keep=(file_col, line_no_col))
    reason = F.col("reason")
    accepted = ~F.col("blank") & reason.isNull()
    per_reason = [F.count(F.when(reason == code, 1)).alias(name) for code, name in REASON_COLUMNS]
    return (judged.groupBy(file_col)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.max(line_no_col).alias("maxLineNo"),
                 F.count(F.when(F.col("blank"), 1)).alias("blankLines"),
                 F.count(F.when(accepted, 1)).alias("acceptedEvents"),
                 F.count(reason).alias("rejectedLines"),
                 *per_reason,
                 F.min(F.when(accepted, F.col("ts"))).alias("firstEventAt"),
                 F.max(F.when(accepted, F.col("ts"))).alias("lastEventAt"))
            .orderBy(file_col))
