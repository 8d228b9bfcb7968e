"""Keeping a current-orders table up to date from batches of order header revisions.

Each batch is merged with the current table by keeping, per
``sales_order_id``, the row with the highest ``revision_number``. The merge is
a maximum, so it is commutative and idempotent: applying the same rows
again, in another order or batching, gives the same table, and an old revision
arriving late never replaces a newer one. A merge writes only the parts of the table that
hold the batch's orders, as their new version (see
:meth:`tablewright.sources.store.TableStore.merge_parts`), so a rerun after a stop, in this
session or a later one, starts from the last complete versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.relational import latest_by_key
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table

ORDER_KEY = ["sales_order_id"]
REVISION = "revision_number"


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rows of ``current`` and ``batch`` reduced to the highest revision per order."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_by_key(rows, ORDER_KEY, REVISION)


def upsert_orders(store: TableStore, name: str, batch: DataFrame, start_empty: bool = False) -> DataFrame:
    """Merge ``batch`` into table ``name`` in ``store``; returns it, also as this session's view ``name``."""
    merged = store.merge_parts(name, batch, ORDER_KEY[0], merge_latest, start_empty=start_empty)
    merged.createOrReplaceTempView(name)
    return merged


def order_headers_upsert(spark: SparkSession, base_dir: str, tables_folder: str | None = None) -> DataFrame:
    """Merge all of ``order_headers`` in ``base_dir`` into the ``current_orders`` table.

    With ``tables_folder``, the table in that folder is brought up to date, whichever session wrote
    it. Without it, the table is built anew from the given headers alone.
    """
    headers = read_table(spark, base_dir, "order_headers")
    store = TableStore(spark, tables_folder)
    return upsert_orders(store, "current_orders", headers, start_empty=tables_folder is None)


CURRENT_ORDERS_TABLE_SQL = """
SELECT sales_order_id, revision_number, order_date, due_date, ship_date, status, online_order_flag,
       customer_id, sales_person_id, territory_id, ship_method_id, sub_total, tax_amt, freight,
       total_due, modified_date
FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) AS rn
      FROM order_headers) WHERE rn = 1
"""


def upsert_orders_stream(headers_stream: DataFrame, store: TableStore, name: str, checkpoint_path: str, available_now: bool = True):
    """Start merging a stream of order header rows into table ``name``; returns the query.

    Each micro-batch is merged with :func:`upsert_orders`. A micro-batch
    replayed after a failure merges the same rows again, which changes
    nothing, so the table is exactly-once without further bookkeeping.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_orders(store, name, batch)

    writer = headers_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
