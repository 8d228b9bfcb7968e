"""The full history of order revisions, with the time that each was in force.

Batches arrive in any order. Each is merged into the parts of the history table that hold its orders, and
only these are written again (see :meth:`tablewright.sources.store.TableStore.merge_parts`). A part keeps the stored
rows; validity and changes follow from an order's neighbouring revisions, so a late revision takes its place
between them, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import copies_once
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table

KEY = ["sales_order_id", "revision_number"]
DERIVED = ["valid_to", "changed"]


def revision_history(headers: DataFrame) -> DataFrame:
    """Each revision once, with ``valid_to`` (the next one's modified_date) and the columns that it ``changed``."""
    rows = copies_once(headers, KEY)
    order = Window.partitionBy("sales_order_id").orderBy("revision_number")
    compared = [c for c in headers.columns if c not in (*KEY, "modified_date")]
    rows = rows.withColumn("previous", F.lag(F.struct(*compared)).over(order))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in compared]
    changed = F.when(F.col("previous").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return rows.select(*headers.columns, F.lead("modified_date").over(order).alias("valid_to"), changed.alias("changed"))


def merge_revisions(store: TableStore, name: str, batch: DataFrame, start_empty: bool = False) -> DataFrame:
    """Merge order headers into the history table ``name``, or into an empty one, and return it."""

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return revision_history(new if stored is None else stored.drop(*DERIVED).unionByName(new))

    return store.merge_parts(name, batch, "sales_order_id", merge, start_empty=start_empty)


def orders_as_of(history: DataFrame, time: F.Column) -> DataFrame:
    """The revision of each order that was in force at ``time``."""
    return history.filter((F.col("modified_date") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def order_revision_history(spark: SparkSession, base_dir: str, tables_folder: str | None = None) -> DataFrame:
    """Merge all of ``order_headers`` into the ``order_revisions`` table.

    With ``tables_folder``, the table in that folder is brought up to date. Without it, a new one is written.
    """
    store = TableStore(spark, tables_folder)
    return merge_revisions(store, "order_revisions", read_table(spark, base_dir, "order_headers"), start_empty=tables_folder is None)


_COMPARED = (
    "order_date due_date ship_date status online_order_flag customer_id sales_person_id territory_id "
    "ship_method_id sub_total tax_amt freight total_due"
).split()
REVISION_HISTORY_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM order_headers)
SELECT sales_order_id, revision_number, {", ".join(_COMPARED)}, modified_date, lead(modified_date) OVER o AS valid_to,
       CASE WHEN row_number() OVER o = 1 THEN [] ELSE list_filter([{", ".join(
           f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER o THEN '{c}' END" for c in _COMPARED
       )}], lambda x: x IS NOT NULL) END AS changed
FROM once WINDOW o AS (PARTITION BY sales_order_id ORDER BY revision_number)
"""
