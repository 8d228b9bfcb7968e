"""Directory clean-up: customers who signed up more than once, and the organisation chart of the staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import folded_text
from tablewright.operators.clusters import linked_groups
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Each customer_id with its ``person_id``, the least id of the same person, and that person's ``records``.

    Rows are one person if they have the same name and also the same e-mail, or the same address and city; such
    matches chain. Case and extra spaces don't matter, and missing values match nothing. Each row is linked only to
    the first row with its values, so a name and address that very many rows share costs one link a row.
    """
    names = ["first_name", "last_name", "email", "address", "city"]
    rows = TableStore(customers.sparkSession).staged("customer_keys", customers.select("customer_id", *(folded_text(c).alias(c) for c in names)))

    def links(*keys: str) -> DataFrame:
        keyed = rows.select("customer_id", *keys).dropna()
        first = keyed.groupBy(*keys).agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
        return keyed.join(first, list(keys)).select(F.col("customer_id").alias("a"), "b")

    same_email = links("first_name", "last_name", "email")
    same_place = links("first_name", "last_name", "address", "city")
    groups = linked_groups(same_email.unionByName(same_place))
    sizes = groups.groupBy("group").agg(F.count("*").alias("records"))
    people = groups.join(sizes, "group").select(F.col("node").alias("customer_id"), F.col("group").alias("person_id"), "records")
    return rows.select("customer_id").join(people, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("records", F.lit(1)).cast("bigint").alias("records")
    )


def customer_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated sign-ups among the store's customers."""
    return duplicate_customers(read_table(spark, base_dir, "customers"))


def _lines(store: TableStore, people: DataFrame) -> DataFrame:
    """Walk up from every row of (id, up): id, up (null where the line ends), top, level, low and team.

    ``low`` is the least id met, and ``team`` counts the rows that lead to this one, itself included. Each round doubles the
    steps, so a line of any length needs few. Rounds end when no line is open, or when those left can only be loops:
    then ``up`` is someone within the loop, everyone in it is the ``up`` of somebody, and their ``team`` means nothing.
    """
    one = F.lit(1).cast("long")
    ended = F.col("up").isNull()
    state = store.staged("lines", people.select(
        "id", "up", F.coalesce("up", "id").alias("top"), (one - ended.cast("long")).alias("level"), F.least("id", "up").alias("low"), one.alias("team")
    ))
    steps, left = 1, state.filter(~ended).count()
    while left:
        above = state.select(*(F.col(c).alias(f"above_{c}") for c in ("id", "up", "top", "level", "low")))
        joining = state.filter(~ended).groupBy(F.col("up").alias("id")).agg(F.sum("team").alias("joining"))
        state = store.staged("lines", state.join(above, F.col("up") == F.col("above_id"), "left").join(joining, "id", "left").select(
            "id",
            F.col("above_up").alias("up"),
            F.coalesce("above_top", "top").alias("top"),
            (F.col("level") + F.coalesce("above_level", F.lit(0))).alias("level"),
            F.least("low", "above_low").alias("low"),
            (F.col("team") + F.coalesce("joining", F.lit(0))).alias("team"),
        ))
        steps, before, left = 2 * steps, left, state.filter(~ended).count()
        # Were a line without a loop still open, somebody on it would have come to its end in this round.
        if left == before and steps >= left:
            break
    return state


def organisation_chart(employees: DataFrame) -> DataFrame:
    """Each employee's top manager, level below them, direct and all reports, and what is wrong with the line.

    ``problem`` is 'loop' if the line of managers never ends (top_id and level are null then), and 'unknown_manager'
    if the own manager is not in the table. Members of a loop count each other as reports. Nobody's reports are
    gathered in a list, and no pairs of manager and report are formed.
    """
    store = TableStore(employees.sparkSession)
    known = employees.select(F.col("employee_id").alias("up"))
    staff = employees.select(F.col("employee_id").alias("id"), "reports_to").join(known, F.col("reports_to") == F.col("up"), "left")
    staff = store.staged("staff", staff)
    lines = _lines(store, staff.select("id", "up")).withColumnRenamed("up", "within")
    # Everyone whose line ends in a loop reports to all of its members.
    open_lines = lines.filter("within is not null").groupBy(F.col("within").alias("id")).agg(F.count("*").alias("n"))
    loops = open_lines.join(lines.select("id", "low"), "id")
    loops = loops.join(loops.groupBy("low").agg(F.sum("n").alias("loop_team")), "low").select("id", "loop_team")
    direct = staff.filter("up <> id").groupBy(F.col("up").alias("id")).agg(F.count("*").alias("direct_reports"))
    ended = F.col("within").isNull()
    return staff.join(lines, "id").join(loops, "id", "left").join(direct, "id", "left").select(
        F.col("id").alias("employee_id"),
        F.when(ended, F.col("top")).alias("top_id"),
        F.when(ended, F.col("level")).cast("int").alias("level"),
        F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
        (F.coalesce("loop_team", "team") - 1).alias("all_reports"),
        F.when(~ended, "loop").when(F.col("reports_to").isNotNull() & F.col("up").isNull(), "unknown_manager").alias("problem"),
    )


def employee_org_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The organisation chart of the whole staff."""
    return organisation_chart(read_table(spark, base_dir, "employees"))
