"""Cards in use at two machines at once, a sign of copied cards.

Two transactions of a card overlap if each starts before the other ends. Those that overlap a
transaction are counted without forming pairs: all that start before it ends, less all that end by the
time it starts. Counted once for the card and once for the card at the same machine, the difference is
the number of overlaps at other machines.

Counts run along each card's time line day by day, and each day opens with the totals of the days
before. A card that holds a large share of all transactions is thus spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import parse_timestamp_text
from tablewright.plans.atm import CHECKED_TRANSACTIONS_CTE, load_valid_transactions
from tablewright.sources.store import TableStore
from tablewright.sources.tables import FEED_COLUMNS

# Order of events at the same second. A transaction that takes no time asks before it is counted, as it overlaps
# only what started earlier and ends later.
_OPENING, _END, _INSTANT_ASKS, _INSTANT, _START = range(-1, 4)


def _events(valid: DataFrame) -> DataFrame:
    """Two events per transaction: id, card, atm, time, kind, and what it adds to starts and ends."""
    start, end = parse_timestamp_text("start_time"), parse_timestamp_text("end_time")

    def event(time: F.Column, kind: int, starts: int, ends: int) -> F.Column:
        return F.struct(time.alias("time"), F.lit(kind).alias("kind"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    events = F.when(
        start == end, F.array(event(start, _INSTANT_ASKS, 0, 0), event(start, _INSTANT, 1, 1))
    ).otherwise(F.array(event(end, _END, 0, 1), event(start, _START, 1, 0)))
    used = valid.filter("cardholder_id is not null and atm_id is not null")
    return used.select("id", F.col("cardholder_id").alias("card"), F.col("atm_id").alias("atm"), F.inline(events))


def _overlaps(events: DataFrame, line: list[str]) -> DataFrame:
    """(id, n) whose sum per transaction is how many others of its time line ``line`` overlap it, less one for itself."""
    events = events.select("id", *line, "time", "kind", "starts", "ends", F.to_date("time").alias("day"))
    days = events.groupBy(*line, "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    before = Window.partitionBy(*line).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = days.select(
        F.lit(None).cast("long").alias("id"),
        *line,
        F.col("day").cast("timestamp_ntz").alias("time"),
        F.lit(_OPENING).alias("kind"),
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("starts", "ends")),
        "day",
    )
    so_far = Window.partitionBy(*line, "day").orderBy("time", "kind")
    starts, ends = F.sum("starts").over(so_far), F.sum("ends").over(so_far)
    n = F.when(F.col("kind") == _END, starts).when(F.col("kind") == _START, -ends).when(F.col("kind") == _INSTANT_ASKS, starts - ends)
    return openings.unionByName(events).select("id", n.alias("n")).filter("id is not null and n is not null")


def card_conflicts(valid: DataFrame) -> DataFrame:
    """Transactions made while their card was in use at another machine, with the number of ``conflicts``.

    ``valid`` has the eight feed columns; cards and machines are compared as stored text, and a null one
    conflicts with nothing. A transaction that starts the second another ends does not conflict with it.
    """
    numbered = valid.select(*FEED_COLUMNS, F.monotonically_increasing_id().alias("id"))
    numbered = TableStore(valid.sparkSession).staged("card_transactions", numbered)
    # Nothing here may arrange the events by card alone: all later steps would keep to that, and a busy card to one task.
    events = _events(numbered)
    same_machine = _overlaps(events, ["card", "atm"]).select("id", (-F.col("n")).alias("n"))
    counts = _overlaps(events, ["card"]).unionByName(same_machine).groupBy("id").agg(F.sum("n").alias("conflicts"))
    return numbered.join(counts.filter("conflicts > 0"), "id").select(*FEED_COLUMNS, "conflicts")


def atm_card_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card conflicts among all valid transactions of the feeds."""
    return card_conflicts(load_valid_transactions(spark, base_dir))


CARD_CONFLICTS_SQL = f"""{CHECKED_TRANSACTIONS_CTE},
numbered AS (SELECT *, row_number() OVER () AS id FROM checked WHERE problem IS NULL)
SELECT a.transaction_id, a.start_time, a.end_time, a.cardholder_id, a.location_id, a.type_id, a.amount, a.atm_id,
       count(*) AS conflicts
FROM numbered a JOIN numbered b ON a.cardholder_id = b.cardholder_id AND a.atm_id <> b.atm_id AND a.s_ts < b.e_ts AND b.s_ts < a.e_ts
GROUP BY a.id, a.transaction_id, a.start_time, a.end_time, a.cardholder_id, a.location_id, a.type_id, a.amount, a.atm_id
"""
