"""The per-account ledger series: every movement with its running balance.

Ledger order within an account is: ``ts`` ascending with nulls first, then
creations before other types, then ``eventId`` (nulls first), then ``delta``
(nulls first). ``seq`` is a row's 1-based position in that order and
``runningBalance`` the sum of the non-null deltas up to and including the row
(null until the first non-null delta).

A running sum is a window over a whole account, and a plain
``Window.partitionBy("accountId")`` sends every row of an account to one task.
A settlement account can hold a large share of all rows, so the log is cut into
ranges of ledger order, and totals are carried from one range to the next:

1. The log's movements are read once and kept as a narrow table in the shared
   scratch folder; everything below reads that table.
2. Every so many rows (``SplitPolicy``), a row drawn by a hash of its ledger
   position becomes a boundary. Rows of an account with boundaries get the
   number of boundaries before them as their chunk; an account without one is
   a chunk of its own. An account, a second or the undated rows can thus be cut
   anywhere. The list of boundaries is short enough to broadcast.
3. Per chunk of a split account, sum the deltas and count the rows; a small
   window over those totals gives each chunk the sums of all earlier ones.
4. One shuffle on (account, chunk) feeds both the join that adds those
   offsets and the window that finishes the running sums.

Rows tied on every ledger-order column are interchangeable: they agree on
everything but possibly ``eventType`` of null or equal deltas. Only such rows
always share a chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.events import ACCOUNT_CREATED, account_key, known_type_filter, signed_delta
from ledgerline.session import staged

WHOLE_ACCOUNT = -1  # chunk of an account that is not split


@dataclass(frozen=True)
class SplitPolicy:
    """How finely the log is cut into ranges.

    A range holds ``chunk_rows`` rows on average, or more where the log would
    otherwise give more than ``chunks`` ranges. That bounds the boundaries
    that every task gets, whatever the size of the log.
    """

    chunk_rows: int = 1_000_000
    chunks: int = 10_000


DEFAULT_POLICY = SplitPolicy()


def ledger_order(prefix: str = "") -> list[Column]:
    """Sort expressions of ledger order."""
    return [F.col(f"{prefix}ts").asc_nulls_first(),
            F.col(f"{prefix}_kind").asc(),
            F.col(f"{prefix}eventId").asc_nulls_first(),
            F.col(f"{prefix}delta").asc_nulls_first()]


def movements(events: DataFrame) -> DataFrame:
    """Known-type rows reduced to their signed delta, repeated rows kept."""
    return (events.where(known_type_filter())
            .select("accountId", "ts", "date", "eventType", "eventId",
                    signed_delta().alias("delta"),
                    F.when(F.col("eventType") == ACCOUNT_CREATED, 0).otherwise(1).alias("_kind")))


@dataclass
class LedgerSeries:
    """The running-balance rows, with the chunks they were computed in.

    ``rows`` has accountId, ts, date, eventType, eventId, delta,
    runningBalance and seq, plus the internal ``_ak`` (account key), ``_chunk``
    and ``_kind`` columns.
    """

    rows: DataFrame

    def split_rows(self) -> DataFrame:
        """Rows of split accounts only.

        The filter is on a window partition column, so Catalyst moves it below
        the window to just after the split-list join: branches built on it
        shuffle only the split accounts' rows.
        """
        return self.rows.where(F.col("_chunk") != WHOLE_ACCOUNT)

    def with_latest_before(self, marked: Column, name: str) -> DataFrame:
        """The rows with ``name``: the latest time of a ``marked`` row strictly before the row's own time.

        Within a chunk this is a window over time. A chunk can start amid the
        rows of one instant, so each chunk is handed the two latest marked
        times of all earlier ones: if the latest is the row's own, the other holds.
        """
        at = F.when(marked, F.col("ts"))
        sooner = (Window.partitionBy("_ak", "_chunk").orderBy(F.unix_micros("ts"))
                  .rangeBetween(Window.unboundedPreceding, -1))
        add = lambda rows: rows.withColumn("_marked", at).withColumn("_before", F.max(at).over(sooner))
        ends = (add(self.split_rows()).groupBy("_ak", "_chunk")
                .agg(F.max(F.when(F.col("_marked").isNotNull(), F.struct("_marked", "_before"))).alias("_end"))
                .select("_ak", "_chunk", F.col("_end._marked").alias("_one"), F.col("_end._before").alias("_two")))
        chunks = Window.partitionBy("_ak").orderBy("_chunk")
        earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
        ends = ends.withColumn("_latest", F.max("_one").over(earlier))
        # Times ascend with the chunks, so the one before the latest was the latest until that came.
        ends = ends.withColumn("_was", F.when(F.col("_one") > F.col("_latest"), F.col("_latest")))
        ends = ends.select("_ak", "_chunk", "_latest", F.greatest(F.max("_two").over(earlier), F.max("_was").over(earlier)).alias("_next"))
        carried = F.when(F.col("_latest") < F.col("ts"), F.col("_latest")).otherwise(F.col("_next"))
        return (add(self.rows).join(ends, ["_ak", "_chunk"], "left")
                .withColumn(name, F.greatest("_before", carried)).drop("_marked", "_before", "_latest", "_next"))

    def chunk_carry(self, value: Column, name: str) -> DataFrame:
        """For each row, ``value`` at the last row of all earlier chunks of its account.

        Null in an account's first chunk. Used to continue lag-style logic
        across chunk boundaries.
        """
        last = (self.split_rows().groupBy("_ak", "_chunk")
                .agg(F.max_by(value, F.col("seq")).alias("_last")))
        prev = Window.partitionBy("_ak").orderBy("_chunk")
        carried = last.select("_ak", "_chunk", F.lag("_last").over(prev).alias(name))
        return self.rows.join(carried, ["_ak", "_chunk"], "left")


def chunk_accounts(rows: DataFrame, position: Column, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``_ak`` (account key) and ``_chunk``: accounts cut at boundaries in the order of ``position``.

    ``position`` is a struct that ascends, nulls first, with an account's rows.
    ``rows`` are read more than once, so they should be a stored table.
    """
    keyed = rows.withColumn("_ak", account_key("accountId"))
    every = max(policy.chunk_rows, rows.count() // policy.chunks)
    bounds = (keyed.select("_ak", position.alias("_at"))
              .where(F.pmod(F.xxhash64("_ak", "_at"), F.lit(every)) == 0).distinct()
              .groupBy("_ak").agg(F.sort_array(F.collect_list("_at")).alias("_bounds")))
    # Binary search: how many boundaries are at or before the row, from the highest power of two down.
    powers = F.transform(F.sequence(F.floor(F.log2(F.size("_bounds"))).cast("int"), F.lit(0)),
                         lambda k: F.call_function("shiftleft", F.lit(1), k))
    passed = F.aggregate(powers, F.lit(0), lambda found, power: F.when(
        F.get("_bounds", found + power - 1) <= position, found + power).otherwise(found))
    return (keyed.join(F.broadcast(bounds), "_ak", "left")
            .withColumn("_chunk", F.when(F.col("_bounds").isNull(), F.lit(WHOLE_ACCOUNT)).otherwise(passed))
            .drop("_bounds"))


def running_totals(chunked: DataFrame, order: list[Column], sums: tuple[str, ...] = ()) -> LedgerSeries:
    """Per-account running sums in ``order``, computed per (account, chunk).

    Adds ``seq`` (1-based position), and for each column c in ``sums`` the
    running sum ``_run_c`` and running non-null count ``_nn_c``. Chunks of
    split accounts start from the totals of their earlier chunks.
    """
    aggs = [F.count(F.lit(1)).alias("_cn")]
    for c in sums:
        aggs += [F.sum(c).alias(f"_cs_{c}"), F.count(c).alias(f"_cnn_{c}")]
    chunk_totals = (chunked.where(F.col("_chunk") != WHOLE_ACCOUNT)
                    .groupBy("_ak", "_chunk").agg(*aggs))
    before = Window.partitionBy("_ak").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.sum("_cn").over(before).alias("_off_n")]
    for c in sums:
        offset_cols += [F.sum(f"_cs_{c}").over(before).alias(f"_off_{c}"),
                        F.sum(f"_cnn_{c}").over(before).alias(f"_offnn_{c}")]
    offsets = chunk_totals.select("_ak", "_chunk", *offset_cols)

    within = Window.partitionBy("_ak", "_chunk").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = [(F.coalesce(F.col("_off_n"), F.lit(0)) + F.row_number().over(within)).cast("long").alias("seq")]
    for c in sums:
        extra += [(F.coalesce(F.col(f"_off_{c}"), F.lit(0))
                   + F.coalesce(F.sum(c).over(running), F.lit(0))).alias(f"_run_{c}"),
                  (F.coalesce(F.col(f"_offnn_{c}"), F.lit(0)) + F.count(c).over(running)).alias(f"_nn_{c}")]
    joined = chunked.join(offsets, ["_ak", "_chunk"], "left")
    keep = [c for c in chunked.columns]
    rows = joined.select(*keep, *extra)
    return LedgerSeries(rows=rows)


def ledger_series(events: DataFrame, policy: SplitPolicy = DEFAULT_POLICY, stored: bool = False) -> LedgerSeries:
    """Running balance and ledger position of every known-type row.

    ``stored`` tells that the events are cheap to read several times, so they are not staged first.
    """
    position = F.struct("ts", "_kind", "eventId", "delta")
    moves = movements(events)
    chunked = chunk_accounts(moves if stored else staged(moves, "movements"), position, policy)
    totals = running_totals(chunked, ledger_order(), sums=("delta",))
    balance = F.when(F.col("_nn_delta") > 0, F.col("_run_delta")).cast("decimal(30,2)")
    rows = totals.rows.select("_ak", "_chunk", "_kind", "accountId", "ts", "date", "eventType", "eventId",
                              "delta", balance.alias("runningBalance"), "seq")
    return LedgerSeries(rows=rows)


def published_series(balances: DataFrame, policy: SplitPolicy = DEFAULT_POLICY) -> LedgerSeries:
    """A ledger series over an already computed balance series.

    Uses the series' own ``seq`` when it has one; otherwise the order is ts
    ascending (nulls first) and, within one instant, null balances first and
    then the higher balance first, so that the last row of an instant holds
    its lowest balance.
    """
    if "seq" in balances.columns:
        order, position = [F.col("_given_seq").asc()], F.struct("_given_seq")
        balances = balances.withColumnRenamed("seq", "_given_seq")
    else:
        order = [F.col("ts").asc_nulls_first(), F.col("runningBalance").desc_nulls_first()]
        position = F.struct("ts", -F.col("runningBalance"))
    chunked = chunk_accounts(balances, position, policy)
    totals = running_totals(chunked, order)
    rows = totals.rows
    if "_given_seq" in rows.columns:
        rows = rows.drop("seq").withColumnRenamed("_given_seq", "seq")
    return LedgerSeries(rows=rows)


def running_count(series: LedgerSeries, flag: str, name: str) -> DataFrame:
    """Running sum of an int flag in ledger order, continued across chunks."""
    rows = series.rows
    chunk_sums = (series.split_rows()
                  .groupBy("_ak", "_chunk").agg(F.sum(flag).alias("_cs")))
    earlier = Window.partitionBy("_ak").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_sums.select("_ak", "_chunk", F.sum("_cs").over(earlier).alias("_off"))
    upto = Window.partitionBy("_ak", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(offsets, ["_ak", "_chunk"], "left")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.sum(flag).over(upto)))
