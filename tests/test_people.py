"""Repeated customers and the organisation chart, against plain Python, on stored tables and on people made up here."""

import random
import re
from collections import Counter

import pytest

from tablewright.operators.clusters import linked_groups
from tablewright.plans import people
from tablewright.sources.tables import read_table
from tests.oracle import data_dir

CUSTOMER = "customer_id long, first_name string, last_name string, address string, city string, email string"


def _persons(rows):
    """Each customer's person and number of records, by following shared values until nothing changes."""
    fold = lambda t: re.sub(" +", " ", (t or "").lower()).strip(" ") or None
    person = {r["customer_id"]: r["customer_id"] for r in rows}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    seen = {}
    for r in rows:
        for keys in (["first_name", "last_name", "email"], ["first_name", "last_name", "address", "city"]):
            key = (len(keys), *(fold(r[k]) for k in keys))
            if None not in key:
                a, b = sorted((root(r["customer_id"]), root(seen.setdefault(key, r["customer_id"]))))
                person[b] = a
    sizes = Counter(map(root, person))
    return sorted((i, root(i), sizes[root(i)]) for i in person)


def _chart(rows):
    """The chart by walking every line step by step."""
    up = {r["employee_id"]: r["reports_to"] for r in rows}
    lines = {}
    for i in up:
        line, at = [], up[i]
        while at in up and at not in line:
            line.append(at)
            at = up[at]
        lines[i] = line, at in up
    everyone = Counter(m for i, (line, _) in lines.items() for m in line if m != i)
    direct = Counter(m for i, m in up.items() if m != i)
    return sorted(
        (i, None if loop else (line or [i])[-1], None if loop else len(line), direct[i], everyone[i],
         "loop" if loop else "unknown_manager" if up[i] is not None and up[i] not in up else None)
        for i, (line, loop) in lines.items()
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_people(spark, folder):
    base = data_dir(folder)
    rows = read_table(spark, base, "customers").collect()
    assert sorted(map(tuple, people.customer_duplicates(spark, base).collect())) == _persons(rows)
    staff = read_table(spark, base, "employees").collect()
    assert sorted(map(tuple, people.employee_org_chart(spark, base).collect()), key=lambda r: r[0]) == _chart(staff)


def test_long_chains_and_a_shared_address_of_customers(spark):
    # Each of the chain has the e-mail of the one before or the address of the one after, in mixed order.
    ids = random.Random(3).sample(range(1000, 2000), 120)
    rows = [(i, "Ann ", "van  Ek", f"{n // 2} Road", "Ede", f"e{(n + 1) // 2}@x") for n, i in enumerate(ids)]
    rows += [(i, "Guest", "GUEST " if i % 2 else "guest", "Till", "Ede", None) for i in range(60)]
    rows += [(500, "Guest", "Guest", "Till", None, ""), (501, "Guest", "Guest", " ", "Ede", ""), (502, None, "Guest", "Till", "Ede", "e1@x")]
    table = spark.createDataFrame(rows, CUSTOMER)
    found = sorted(map(tuple, people.duplicate_customers(table).collect()))
    assert found == _persons(table.collect())
    assert {n for _, _, n in found} == {1, 60, 120}
    assert people.duplicate_customers(table.limit(0)).count() == 0


def test_chart_with_loops_tails_and_a_long_line(spark):
    up = {n: n - 1 for n in range(2, 40)} | {1: None}  # a line of 39 steps
    up |= {100: 102, 101: 100, 102: 101, 103: 102, 104: 103, 105: 103}  # a loop of three with people below it
    up |= {200: 200, 201: 200, 300: 999, 301: 300} | {400 + n: 1 for n in range(50)}
    table = spark.createDataFrame(list(up.items()), "employee_id long, reports_to long")
    found = sorted(map(tuple, people.organisation_chart(table).collect()), key=lambda r: r[0])
    assert found == _chart(table.collect())
    assert people.organisation_chart(table.limit(0)).count() == 0


def test_groups_of_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, n) for n in range(300, 400)] + [(1, 1)]
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert {tuple(r) for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()} == set(group.items())
