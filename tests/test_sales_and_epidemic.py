"""Sales and epidemic rules on small hand-made rows (all values invented for the test)."""

import datetime as dt

from tablewright.plans import epidemic, sales
from tablewright.streaming.upserts import merge_latest

HEADER_SCHEMA = (
    "sales_order_id long, revision_number int, order_date timestamp_ntz, due_date timestamp_ntz, "
    "ship_date timestamp_ntz, status int, online_order_flag int, customer_id long, sales_person_id int, "
    "territory_id int, ship_method_id int, sub_total double, tax_amt double, freight double, "
    "total_due double, modified_date timestamp_ntz"
)


def _header(oid, rev, order, due, ship, status=5, online=1, territory=1, ship_method=1):
    d = dt.datetime
    return (oid, rev, d(*order), d(*due), d(*ship) if ship else None, status, online, 7, None,
            territory, ship_method, 10.0, 1.0, 1.0, 12.0, d(2020, 1, 1))


def test_fulfilment_timing_and_decoding(spark):
    headers = spark.createDataFrame(
        [
            _header(1, 1, (2020, 1, 1, 13), (2020, 1, 10), (2020, 1, 10, 23)),  # ships on due date: early
            _header(2, 1, (2020, 1, 1), (2020, 1, 10), (2020, 1, 11)),  # late
            _header(3, 1, (2020, 1, 1), (2020, 1, 10), None, status=0, online=0),  # unshipped: late
            _header(4, 1, (2020, 1, 1), (2020, 1, 10), None, territory=99),  # unknown territory
            _header(2, 2, (2020, 1, 1), (2020, 1, 10), (2020, 1, 9), status=6),  # newer revision
        ],
        HEADER_SCHEMA,
    )
    territories = spark.createDataFrame([(1, "Northwest", "US", "North America", 0.0)],
                                        "territory_id int, name string, country_region_code string, group_name string, sales_ytd double")
    ships = spark.createDataFrame([(1, "XRQ - TRUCK GROUND", 1.0, 1.0)], "ship_method_id int, name string, ship_base double, ship_rate double")
    got = {r["sales_order_id"]: r for r in sales.order_fulfilment(headers, territories, ships).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["fulfilment_days"], got[1]["processing_days"], got[1]["shipment_timing"]) == (9, 9, "Shipped Early")
    assert (got[2]["order_status"], got[2]["shipment_timing"]) == ("Cancelled", "Shipped Early")
    assert (got[3]["order_status"], got[3]["order_type"], got[3]["processing_days"], got[3]["shipment_timing"]) == (
        None, "Offline", None, "Shipped Late")
    assert got[1]["order_date"] == dt.date(2020, 1, 1)


def test_late_low_revision_never_replaces(spark):
    newer = spark.createDataFrame([_header(1, 3, (2020, 1, 1), (2020, 1, 5), None)], HEADER_SCHEMA)
    older = spark.createDataFrame([_header(1, 2, (2020, 1, 1), (2020, 1, 5), (2020, 1, 2))], HEADER_SCHEMA)
    current = merge_latest(merge_latest(None, newer), older).collect()
    assert [(r["sales_order_id"], r["revision_number"]) for r in current] == [(1, 3)]


CASES_SCHEMA = (
    "continent string, location string, date timestamp_ntz, population double, total_cases double, "
    "new_cases double, total_deaths string, new_deaths string"
)


def test_death_text_and_rates(spark):
    d = dt.datetime
    cases = spark.createDataFrame(
        [
            ("Europe", "A", d(2021, 1, 1), 100.0, 0.0, 1.0, "9", "1"),
            ("Europe", "A", d(2021, 1, 2), 100.0, 50.0, -2.0, "1,234", ""),
            ("Europe", "B", d(2021, 1, 1), None, 10.0, None, "10", "-1"),
            (None, "World", d(2021, 1, 1), 200.0, 60.0, 3.0, "19", "x"),
        ],
        CASES_SCHEMA,
    )
    fatality = {(r["location"], r["date"].day): r["death_pct"] for r in epidemic.case_fatality(cases).collect()}
    assert fatality[("A", 1)] is None  # zero cases
    assert fatality[("A", 2)] is None  # '1,234' is not read
    assert fatality[("B", 1)] == 100.0
    cont = {r["continent"]: r["peak_deaths"] for r in epidemic.peak_deaths_continent(cases).collect()}
    assert cont == {"Europe": 10}
    daily = {r["date"].day: (r["cases"], r["deaths"]) for r in epidemic.global_daily(cases).collect()}
    assert daily == {1: (1.0, 0), 2: (-2.0, None)}
    quality = {(r["location"], r["date"].day, r["problem"]): r["rows"] for r in epidemic.data_quality(cases).collect()}
    assert quality == {
        ("A", 2, "bad_deaths_text"): 1,
        ("A", 2, "negative_new_cases"): 1,
        ("B", 1, "missing_population"): 1,
        ("World", 1, "bad_deaths_text"): 1,
    }


def test_staged_coverage_is_integer_divided(spark):
    d = dt.datetime
    cases = spark.createDataFrame(
        [("Asia", "C", d(2021, 1, 1), 100.9, 1.0, 1.0, "0", "0"), ("Asia", "C", d(2021, 1, 2), 100.9, 1.0, 1.0, "0", "0")],
        CASES_SCHEMA,
    )
    vaccs = spark.createDataFrame(
        [("Asia", "C", d(2021, 1, 1), 100.9, "50", None, None, None), ("Asia", "C", d(2021, 1, 2), 100.9, "100", None, None, None)],
        "continent string, location string, date timestamp_ntz, population double, new_vaccinations string, "
        "total_vaccinations string, people_vaccinated string, people_fully_vaccinated string",
    )
    got = [(r["population"], r["running_vaccinations"], r["coverage_pct"])
           for r in epidemic.vaccination_staged(cases, vaccs).orderBy("date").collect()]
    assert got == [(100, 50, 0), (100, 150, 100)]
