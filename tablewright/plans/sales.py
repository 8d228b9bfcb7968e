"""Sales orders: current revisions, fulfilment, line labelling and revenue rollups.

Order headers may arrive again with a higher ``revision_number``; every job
works on the *current* orders, the highest revision of each order. Lines can be
repeated as identical copies and are kept once per ``sales_order_detail_id``.
Territories, ship methods and products are small lookups, which Spark broadcasts
by its own size estimate; headers and lines grow with the data and are
joined with shuffles (pre-aggregated first where the report allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import copies_once, latest_by_key, top_k
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table

ORDER_STATUS = {  # status code -> label; other codes decode to NULL
    1: "In Process",
    2: "Approved",
    3: "Backordered",
    4: "Rejected",
    5: "Shipped",
    6: "Cancelled",
}
ORDER_TYPE = {0: "Offline", 1: "Online"}  # online_order_flag -> label
SHIPPED_EARLY = "Shipped Early"
SHIPPED_LATE = "Shipped Late"


def _decode(c, mapping: dict) -> F.Column:
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr


# --------------------------------------------------------------------------- inputs


def current_orders(headers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The highest revision of each order, with ``columns`` as stored (all by default).

    Rows of one (order, revision) are identical copies, so keeping only the
    columns a report needs before picking the revision gives the same rows and
    keeps the other columns out of the shuffle.
    """
    if columns is not None:
        keep = ["sales_order_id", "revision_number"] + [c for c in columns if c not in ("sales_order_id", "revision_number")]
        headers = headers.select(*keep)
    return latest_by_key(headers, ["sales_order_id"], "revision_number")


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One order line per ``sales_order_detail_id`` (repeats are identical copies).

    ``columns`` limits the line columns kept (all by default).
    """
    return copies_once(lines, ["sales_order_detail_id"], columns)


# ------------------------------------------------------------------ order fulfilment


def order_fulfilment(
    headers: DataFrame,
    territories: DataFrame,
    ship_methods: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Fulfilment report per current order.

    Day counts are midnights crossed from the order date; shipping on the due
    date counts as early, and an unshipped order (NULL ship date) as late.
    Orders with a NULL or unknown territory or ship method drop out. ``extra``
    names current-order columns to carry along (for reports built on top),
    so the current revisions are derived only once.
    """
    needed = [
        "customer_id", "sales_person_id", "order_date", "due_date", "ship_date",
        "status", "online_order_flag", "territory_id", "ship_method_id", *extra,
    ]
    orders = current_orders(headers, needed)
    terr = territories.select("territory_id", F.col("name").alias("territory"), F.col("group_name").alias("continent"))
    ship = ship_methods.select("ship_method_id", F.col("name").alias("shipping_company"))
    joined = orders.join(terr, "territory_id").join(ship, "ship_method_id")
    order_date = F.col("order_date").cast("date")
    due_date = F.col("due_date").cast("date")
    ship_date = F.col("ship_date").cast("date")
    fulfilment = F.datediff(due_date, order_date)
    processing = F.datediff(ship_date, order_date)
    return joined.select(
        "sales_order_id",
        "customer_id",
        "sales_person_id",
        order_date.alias("order_date"),
        due_date.alias("due_date"),
        ship_date.alias("ship_date"),
        "shipping_company",
        fulfilment.alias("fulfilment_days"),
        processing.alias("processing_days"),
        _decode(F.col("status"), ORDER_STATUS).alias("order_status"),
        _decode(F.col("online_order_flag"), ORDER_TYPE).alias("order_type"),
        "territory",
        "continent",
        F.when(fulfilment >= processing, SHIPPED_EARLY).otherwise(SHIPPED_LATE).alias("shipment_timing"),
        *extra,
    )


def sales_order_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fulfilment report over the tables in ``base_dir``."""
    return order_fulfilment(
        read_table(spark, base_dir, "order_headers"),
        read_table(spark, base_dir, "territories"),
        read_table(spark, base_dir, "ship_methods"),
    )


CURRENT_ORDERS_SQL = """
current_orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) AS rn
        FROM order_headers
    ) WHERE rn = 1
)"""

ORDER_FULFILMENT_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT o.sales_order_id, o.customer_id, o.sales_person_id,
       CAST(o.order_date AS DATE) AS order_date, CAST(o.due_date AS DATE) AS due_date,
       CAST(o.ship_date AS DATE) AS ship_date, s.name AS shipping_company,
       CAST(date_diff('day', CAST(o.order_date AS DATE), CAST(o.due_date AS DATE)) AS INTEGER) AS fulfilment_days,
       CAST(date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE)) AS INTEGER) AS processing_days,
       CASE o.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
            WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' END AS order_status,
       CASE o.online_order_flag WHEN 0 THEN 'Offline' WHEN 1 THEN 'Online' END AS order_type,
       t.name AS territory, t.group_name AS continent,
       CASE WHEN date_diff('day', CAST(o.order_date AS DATE), CAST(o.due_date AS DATE))
                 >= date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE))
            THEN 'Shipped Early' ELSE 'Shipped Late' END AS shipment_timing
FROM current_orders o
JOIN territories t ON o.territory_id = t.territory_id
JOIN ship_methods s ON o.ship_method_id = s.ship_method_id
"""

# ---------------------------------------------------------------------- line details


def line_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct order line labelled with its product name, category and subcategory.

    Lines of unknown products, or of products without a subcategory, drop out.
    """
    prod = products.where(F.col("subcategory_id").isNotNull()).select(
        "product_id", F.col("name").alias("product_name"), "category", "subcategory"
    )
    kept = ["sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount", "line_total"]
    return distinct_lines(lines, kept).join(prod, "product_id").select(
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        F.col("order_qty").alias("quantity"),
        "unit_price",
        F.col("unit_price_discount").alias("discount"),
        F.col("line_total").alias("sales"),
    )


def sales_line_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_details(read_table(spark, base_dir, "order_lines"), read_table(spark, base_dir, "products"))


LINE_DETAILS_SQL = """
SELECT l.sales_order_id, l.sales_order_detail_id, l.product_id, p.name AS product_name,
       p.category, p.subcategory, l.order_qty AS quantity, l.unit_price,
       l.unit_price_discount AS discount, l.line_total AS sales
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN products p ON l.product_id = p.product_id
WHERE p.subcategory_id IS NOT NULL
"""

# --------------------------------------------------------------- customer territory


def customer_territories(headers: DataFrame, territories: DataFrame) -> DataFrame:
    """Distinct (customer, territory) pairs of current orders, with the territory name."""
    pairs = current_orders(headers, ["customer_id", "territory_id"]).select("customer_id", "territory_id").distinct()
    terr = territories.select("territory_id", F.col("name").alias("territory"))
    return pairs.join(terr, "territory_id").select("customer_id", "territory_id", "territory")


def sales_customer_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_territories(read_table(spark, base_dir, "order_headers"), read_table(spark, base_dir, "territories"))


CUSTOMER_TERRITORY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT DISTINCT o.customer_id, o.territory_id, t.name AS territory
FROM current_orders o JOIN territories t ON o.territory_id = t.territory_id
"""

# ----------------------------------------------------------------- customer summary


def customer_summary(headers: DataFrame) -> DataFrame:
    """Per customer: current orders, total due, first and last order date.

    A few customers hold many orders; partial aggregation collapses them to one
    row per task before the shuffle.
    """
    return current_orders(headers, ["customer_id", "total_due", "order_date"]).groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("total_due").alias("total_due"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def sales_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_summary(read_table(spark, base_dir, "order_headers"))


CUSTOMER_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT customer_id, count(*) AS orders, sum(total_due) AS total_due,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM current_orders GROUP BY customer_id
"""

# ------------------------------------------------------- monthly territory revenue


def monthly_territory_revenue(lines: DataFrame, headers: DataFrame, territories: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per (year, month) of order date and territory group.

    Lines are first summed per order, so the join to the orders moves one row
    per order instead of one per line; both sides then arrive partitioned by
    ``sales_order_id`` and the join needs no further exchange.
    """
    per_order = distinct_lines(lines, ["sales_order_id", "order_qty", "line_total"]).groupBy("sales_order_id").agg(
        F.sum("order_qty").alias("quantity"), F.sum("line_total").alias("revenue")
    )
    orders = current_orders(headers, ["order_date", "territory_id"]).select("sales_order_id", "order_date", "territory_id")
    terr = territories.select("territory_id", "group_name")
    joined = per_order.join(orders, "sales_order_id").join(terr, "territory_id")
    return joined.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "group_name"
    ).agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
    )


def sales_monthly_territory_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_territory_revenue(
        read_table(spark, base_dir, "order_lines"),
        read_table(spark, base_dir, "order_headers"),
        read_table(spark, base_dir, "territories"),
    )


MONTHLY_TERRITORY_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       t.group_name, count(DISTINCT l.sales_order_id) AS orders,
       CAST(sum(l.order_qty) AS BIGINT) AS quantity, sum(l.line_total) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN current_orders o ON l.sales_order_id = o.sales_order_id
JOIN territories t ON o.territory_id = t.territory_id
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- category revenue


def category_revenue(details: DataFrame) -> DataFrame:
    """Lines, distinct orders, quantity and revenue per (category, subcategory)."""
    return details.groupBy("category", "subcategory").agg(
        F.count("*").alias("lines"),
        F.count_distinct("sales_order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales").alias("revenue"),
    )


def sales_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_revenue(sales_line_details(spark, base_dir))


CATEGORY_REVENUE_SQL = f"""
SELECT category, subcategory, count(*) AS lines, count(DISTINCT sales_order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, sum(sales) AS revenue
FROM ({LINE_DETAILS_SQL}) GROUP BY category, subcategory
"""

# ----------------------------------------------------------- shipment timing summary


def shipment_timing_summary(fulfilment: DataFrame) -> DataFrame:
    """Early and late shipment counts and the late share per shipping company."""
    return fulfilment.groupBy("shipping_company").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("shipment_timing") == SHIPPED_EARLY).alias("early"),
        F.count_if(F.col("shipment_timing") == SHIPPED_LATE).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("orders"))


def sales_shipment_timing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return shipment_timing_summary(sales_order_fulfilment(spark, base_dir))


SHIPMENT_TIMING_SUMMARY_SQL = f"""
SELECT shipping_company, count(*) AS orders,
       count(*) FILTER (WHERE shipment_timing = 'Shipped Early') AS early,
       count(*) FILTER (WHERE shipment_timing = 'Shipped Late') AS late,
       (count(*) FILTER (WHERE shipment_timing = 'Shipped Late')) / count(*) AS late_share
FROM ({ORDER_FULFILMENT_SQL}) GROUP BY shipping_company
"""

# -------------------------------------------------------------------- top products


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue; ties go to the smaller product_id.

    Revenue is summed by product_id alone, which needs no sort, and a top-k keeps ``k`` rows per
    task; only the winners get their names.
    """
    revenue = line_details(lines, products).groupBy("product_id").agg(F.sum("sales").alias("revenue"))
    top = top_k(revenue, k, [F.desc("revenue"), F.asc("product_id")])
    named = top.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_id")))
    return named.select(rank.cast("int").alias("rank"), "product_id", "product_name", "revenue")


def sales_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products(read_table(spark, base_dir, "order_lines"), read_table(spark, base_dir, "products"))


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, revenue
FROM (SELECT product_id, any_value(product_name) AS product_name, sum(sales) AS revenue
      FROM ({LINE_DETAILS_SQL}) GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 10
"""

# --------------------------------------------------------------- referential audit

AUDIT_COLUMNS = ["source", "record_id", "problem"]


def referential_audit(
    headers: DataFrame,
    lines: DataFrame,
    territories: DataFrame,
    ship_methods: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """(source, record_id, problem) for every broken reference or unknown status.

    Current orders are checked for missing or unknown territory and ship
    method and a status outside 1-6; distinct lines for a missing order header
    and an unknown product. A record with two problems gives two rows.
    """
    orders = current_orders(headers, ["territory_id", "ship_method_id", "status"])
    terr = territories.select(F.col("territory_id").alias("_tid"), F.lit(True).alias("_t_ok"))
    ship = ship_methods.select(F.col("ship_method_id").alias("_sid"), F.lit(True).alias("_s_ok"))
    checked = orders.join(terr, orders["territory_id"] == terr["_tid"], "left").join(
        ship, orders["ship_method_id"] == ship["_sid"], "left"
    )
    order_problems = F.array(
        F.when(F.col("territory_id").isNull(), "missing_territory"),
        F.when(F.col("territory_id").isNotNull() & F.col("_t_ok").isNull(), "unknown_territory"),
        F.when(F.col("ship_method_id").isNull(), "missing_ship_method"),
        F.when(F.col("ship_method_id").isNotNull() & F.col("_s_ok").isNull(), "unknown_ship_method"),
        F.when(~F.col("status").between(1, 6) | F.col("status").isNull(), "unknown_status"),
    )
    order_rows = checked.select(
        F.lit("order_headers").alias("source"),
        F.col("sales_order_id").alias("record_id"),
        F.explode(F.filter(order_problems, lambda p: p.isNotNull())).alias("problem"),
    )

    known_orders = headers.select(F.col("sales_order_id").alias("_oid")).distinct().withColumn("_o_ok", F.lit(True))
    prod = products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_p_ok"))
    dl = distinct_lines(lines, ["sales_order_id", "product_id"])
    line_checked = dl.join(known_orders, dl["sales_order_id"] == known_orders["_oid"], "left").join(
        prod, dl["product_id"] == prod["_pid"], "left"
    )
    line_problems = F.array(
        F.when(F.col("_o_ok").isNull(), "orphan_line"),
        F.when(F.col("_p_ok").isNull(), "unknown_product"),
    )
    line_rows = line_checked.select(
        F.lit("order_lines").alias("source"),
        F.col("sales_order_detail_id").alias("record_id"),
        F.explode(F.filter(line_problems, lambda p: p.isNotNull())).alias("problem"),
    )
    return order_rows.unionByName(line_rows)


def sales_referential_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit findings, written to the quarantine list table and read back from it."""
    findings = referential_audit(
        read_table(spark, base_dir, "order_headers"),
        read_table(spark, base_dir, "order_lines"),
        read_table(spark, base_dir, "territories"),
        read_table(spark, base_dir, "ship_methods"),
        read_table(spark, base_dir, "products"),
    )
    return TableStore(spark).replace("sales_reference_quarantine", findings)


REFERENTIAL_AUDIT_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
lines AS (SELECT DISTINCT * FROM order_lines)
SELECT 'order_headers' AS source, sales_order_id AS record_id, 'missing_territory' AS problem
  FROM current_orders WHERE territory_id IS NULL
UNION ALL
SELECT 'order_headers', sales_order_id, 'unknown_territory' FROM current_orders
  WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM territories)
UNION ALL
SELECT 'order_headers', sales_order_id, 'missing_ship_method' FROM current_orders WHERE ship_method_id IS NULL
UNION ALL
SELECT 'order_headers', sales_order_id, 'unknown_ship_method' FROM current_orders
  WHERE ship_method_id IS NOT NULL AND ship_method_id NOT IN (SELECT ship_method_id FROM ship_methods)
UNION ALL
SELECT 'order_headers', sales_order_id, 'unknown_status' FROM current_orders
  WHERE status IS NULL OR status NOT BETWEEN 1 AND 6
UNION ALL
SELECT 'order_lines', sales_order_detail_id, 'orphan_line' FROM lines
  WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_headers)
UNION ALL
SELECT 'order_lines', sales_order_detail_id, 'unknown_product' FROM lines
  WHERE product_id NOT IN (SELECT product_id FROM products)
"""

# ---------------------------------------------------------- salesperson performance


def salesperson_performance(fulfilment: DataFrame) -> DataFrame:
    """Orders, revenue (the current order's sub-total) and late shipments per sales person.

    ``fulfilment`` is the fulfilment report carrying ``sub_total``.
    """
    rows = fulfilment.where(F.col("sales_person_id").isNotNull())
    return rows.groupBy("sales_person_id").agg(
        F.count("*").alias("orders"),
        F.sum("sub_total").alias("revenue"),
        F.count_if(F.col("shipment_timing") == SHIPPED_LATE).alias("late"),
    )


def sales_salesperson_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    report = order_fulfilment(
        read_table(spark, base_dir, "order_headers"),
        read_table(spark, base_dir, "territories"),
        read_table(spark, base_dir, "ship_methods"),
        extra=("sub_total",),
    )
    return salesperson_performance(report)


SALESPERSON_PERFORMANCE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT f.sales_person_id, count(*) AS orders, sum(o.sub_total) AS revenue,
       count(*) FILTER (WHERE f.shipment_timing = 'Shipped Late') AS late
FROM ({ORDER_FULFILMENT_SQL}) f JOIN current_orders o ON f.sales_order_id = o.sales_order_id
WHERE f.sales_person_id IS NOT NULL
GROUP BY f.sales_person_id
"""


# -------------------------------------------------------------- customer cohorts


def customer_cohorts(headers: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first current order, followed month by month.

    One row per (cohort year and month, order year and month) that occurs:
    ``customers`` counts distinct customers of the cohort ordering that month,
    ``orders`` their current orders and ``total_due`` the amount. Orders are
    first summed per (customer, month), so the window that finds a customer's
    first month sees at most one row per month, however many orders the
    customer placed.
    """
    orders = current_orders(headers, ["customer_id", "order_date", "total_due"]).select("customer_id", "order_date", "total_due")
    month = F.trunc("order_date", "month")
    per_month = orders.groupBy("customer_id", month.alias("order_month")).agg(
        F.count("*").alias("orders"), F.sum("total_due").alias("total_due")
    )
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    joined = per_month.withColumn("cohort_month", first)
    return joined.groupBy(
        F.year("cohort_month").alias("cohort_year"),
        F.month("cohort_month").alias("cohort_month"),
        F.year("order_month").alias("order_year"),
        F.month("order_month").alias("order_month"),
    ).agg(
        F.count("*").alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("total_due").alias("total_due"),
    )


def sales_customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohorts(read_table(spark, base_dir, "order_headers"))


CUSTOMER_COHORTS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
per_month AS (
    SELECT customer_id, date_trunc('month', order_date) AS order_month, count(*) AS orders, sum(total_due) AS total_due
    FROM current_orders GROUP BY 1, 2
),
firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM per_month GROUP BY 1)
SELECT CAST(year(f.cohort_month) AS INTEGER) AS cohort_year, CAST(month(f.cohort_month) AS INTEGER) AS cohort_month,
       CAST(year(p.order_month) AS INTEGER) AS order_year, CAST(month(p.order_month) AS INTEGER) AS order_month,
       count(*) AS customers, CAST(sum(p.orders) AS BIGINT) AS orders, sum(p.total_due) AS total_due
FROM per_month p JOIN firsts f ON p.customer_id = f.customer_id
GROUP BY 1, 2, 3, 4
"""
