"""Jobs on a few rows whose results are worked out by hand (all values invented for the test)."""

import datetime as dt

from tablewright.plans import atm, epidemic, sales
from tablewright.plans.calendar import calendar_dimension
from tablewright.sources.tables import FEED_COLUMNS
from tests.test_sales_and_epidemic import CASES_SCHEMA, HEADER_SCHEMA

D = dt.datetime


def _transactions(spark):
    rows = [
        ("t1", "2019-01-01 10:00:00", "2019-01-01 10:02:00", "c1", "L1", "1", "100", "A"),
        ("t2", "2019-01-01 10:30:00", "2019-01-01 10:34:00", "c1", "L1", "2", "50", "A"),
        ("t3", "2019-01-06 23:59:30", "2019-01-07 00:00:10", "", "L1", "1", "30", "B"),
        ("t4", "2019-01-06 09:00:00", "2019-01-06 09:01:00", "c3", "L2", "9", "10", "B"),  # no such type
        ("t5", "2019-01-06 09:00:00", "2019-01-06 09:01:00", "c3", "L2", "1", "N/A", "B"),  # no amount
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))


def _cases(spark):
    rows = [
        ("Europe", "Aland", D(2020, 12, 31), 100.0, 10.0, 4.0, "1", "1"),  # a Thursday
        ("Europe", "Aland", D(2021, 1, 2), 100.0, 20.0, 6.0, "2", "1"),  # the same week
        ("Europe", "Aland", D(2021, 1, 3), 100.0, 25.0, 5.0, "4", "2"),  # Sunday: the next week
        ("Europe", "Bland", D(2021, 1, 3), 50.0, 20.0, 6.0, "1,000", None),
        ("", "Cland", D(2021, 1, 3), None, 8.0, None, "3", "3"),
        (None, "World", D(2021, 1, 3), 999.0, 90.0, 50.0, "70", "7"),
    ]
    return spark.createDataFrame(rows, CASES_SCHEMA)


def _headers(spark):
    def order(number, revision, day, customer, total, person=None, ship=None):
        return (number, revision, day, D(2021, 3, 9), ship, 5, 1, customer, person, 1, 1, total, 0.0, 0.0, total, day)

    rows = [
        order(1, 1, D(2021, 1, 5), 7, 10.0, 4, D(2021, 3, 9)),
        order(1, 2, D(2021, 1, 5), 7, 12.0, 4, D(2021, 3, 10)),  # replaces the one above
        order(2, 1, D(2021, 3, 1), 7, 20.0, 4, D(2021, 3, 9)),
        order(3, 1, D(2021, 3, 2), 8, 30.0),
    ]
    return spark.createDataFrame(rows, HEADER_SCHEMA)


def _lines(spark):
    rows = [
        (1, 11, None, 2, 100, 5.0, 0.0, 10.0, D(2021, 1, 5)),
        (1, 11, None, 2, 100, 5.0, 0.0, 10.0, D(2021, 1, 5)),  # an exact repeat
        (2, 12, None, 1, 101, 20.0, 0.0, 20.0, D(2021, 3, 1)),
        (3, 13, None, 3, 100, 5.0, 0.0, 15.0, D(2021, 3, 2)),
        (9, 14, None, 1, 9999, 1.0, 0.0, 1.0, D(2021, 3, 2)),  # neither the order nor the product exists
    ]
    return spark.createDataFrame(
        rows,
        "sales_order_id long, sales_order_detail_id long, carrier_tracking_number string, order_qty int, "
        "product_id int, unit_price double, unit_price_discount double, line_total double, modified_date timestamp_ntz",
    )


def _lookups(spark):
    territories = spark.createDataFrame([(1, "North", "US", "North America", 0.0)],
                                        "territory_id int, name string, country_region_code string, group_name string, sales_ytd double")
    ships = spark.createDataFrame([(1, "Truck", 1.0, 1.0)], "ship_method_id int, name string, ship_base double, ship_rate double")
    products = spark.createDataFrame([(100, "Bell", 1, "Bells", 5, "Parts"), (101, "Helmet", 2, "Helmets", 6, "Clothing")],
                                     "product_id int, name string, subcategory_id int, subcategory string, category_id int, category string")
    return territories, ships, products


def _businesses(spark):
    rows = [
        ("b1", "Alba", "Marlow Bay", 4.5, 10, "Restaurants, Bars, Restaurants", ["Monday|9:0-17:0", "Friday|9:0-12:0"]),
        ("b2", "Bode", "Marlow Bay", 3.5, 5, "Restaurants", ["Monday|8:0-9:0"]),
        ("b3", "Cove", "Marlow Bay", 2.5, 1, "Restaurants", None),
        ("b4", "Dune", "marlow bay", 2.0, 7, "Restaurants", ["Monday|8:0-9:0"]),
        ("b5", "Eyot", "Marlow Bay", None, 2, None, ["Monday|8:0-9:0"]),
    ]
    return spark.createDataFrame(rows, "business_id string, name string, city string, stars double, review_count int, categories string, hours array<string>")


def _rows(result):
    return sorted((tuple(r) for r in result.collect()), key=str)


def test_cash_machine_reports(spark):
    tx = _transactions(spark)
    valid = atm.valid_transactions(tx)
    week = calendar_dimension(spark, dt.date(2019, 1, 1), dt.date(2019, 1, 7))
    daily = _rows(atm.daily_activity(valid, week))
    assert len(daily) == 7
    assert daily[0] == (dt.date(2019, 1, 1), "Tuesday", 1, 2, 150, 3.0)
    assert daily[1] == (dt.date(2019, 1, 2), "Wednesday", 0, 0, None, None)
    assert daily[5] == (dt.date(2019, 1, 6), "Sunday", 0, 1, 30, 1.0)
    assert _rows(atm.weekly_activity(valid, week)) == [(2019, 1, 5, 2, 2, 150), (2019, 2, 2, 0, 1, 30)]
    assert _rows(atm.hourly_profile(valid)) == [(10, "1", 1, 100, 100.0), (10, "2", 1, 50, 50.0), (23, "1", 1, 30, 30.0)]
    late = D(2019, 1, 6, 23, 59, 30)
    assert _rows(atm.cardholder_activity(valid)) == [
        ("", 1, 30, late, late), ("c1", 2, 100, D(2019, 1, 1, 10), D(2019, 1, 1, 10, 30))]
    assert _rows(atm.location_type_mix(valid)) == [("L1", "1", 2, 2 / 3), ("L1", "2", 1, 1 / 3)]
    assert _rows(atm.distinct_cardholders_approx(valid)) == [("A", 1, 2), ("B", 1, 1)]  # an empty id counts
    maintenance = spark.createDataFrame([("A", "80", "1000"), ("A", "80", "1000"), ("C", "5", "5")],
                                        "atm_id string, utilization string, mtbf_hours string")
    assert _rows(atm.machine_usage(valid, maintenance)) == [("A", 2, 150, 1, 80, 1000), ("B", 1, 30, 1, None, None)]
    assert _rows(atm.problem_summary(atm.validate_transactions(tx))) == [("B", "bad_amount", 1), ("B", "bad_type", 1)]


def test_epidemic_peaks_and_rates(spark):
    cases = _cases(spark)
    rates = {(r.location, r.date.day): r.case_pct for r in epidemic.infection_rate(cases).collect()}
    assert rates == {("Aland", 31): 10.0, ("Aland", 2): 20.0, ("Aland", 3): 25.0, ("Bland", 3): 40.0,
                     ("Cland", 3): None, ("World", 3): 90 / 999 * 100}
    assert _rows(epidemic.peak_infection(cases))[:3] == [
        ("Aland", 100.0, 25.0, 25.0), ("Bland", 50.0, 20.0, 40.0), ("Cland", None, 8.0, None)]
    assert _rows(epidemic.peak_deaths(epidemic.countries(cases))) == [
        ("Aland", 100.0, 4, 4.0), ("Bland", 50.0, None, None), ("Cland", None, 3, None)]
    assert _rows(epidemic.peak_deaths_continent(cases)) == [("", 3), ("Europe", 4)]
    assert _rows(epidemic.peak_deaths_groups(cases)) == [("World", 70)]
    assert _rows(epidemic.peak_new_cases_day(cases)) == [("Aland", D(2021, 1, 2), 6.0), ("Bland", D(2021, 1, 3), 6.0)]


def test_epidemic_totals_and_latest_status(spark):
    cases = _cases(spark)
    assert _rows(epidemic.continent_daily(cases)) == [
        ("", D(2021, 1, 3), None, 3), ("Europe", D(2020, 12, 31), 4.0, 1),
        ("Europe", D(2021, 1, 2), 6.0, 1), ("Europe", D(2021, 1, 3), 11.0, 2)]
    assert _rows(epidemic.latest_country_status(cases)) == [
        ("Aland", D(2021, 1, 3), 100.0, 25.0, 4, 25.0, 16.0),
        ("Bland", D(2021, 1, 3), 50.0, 20.0, None, 40.0, None),
        ("Cland", D(2021, 1, 3), None, 8.0, 3, None, 37.5)]
    # the week over New Year stays whole
    assert _rows(epidemic.weekly_country_totals(cases))[:2] == [
        ("Aland", dt.date(2020, 12, 27), 10.0, 2, None, None), ("Aland", dt.date(2021, 1, 3), 5.0, 2, -5.0, 0)]


def test_order_reports(spark):
    headers, lines = _headers(spark), _lines(spark)
    territories, ships, products = _lookups(spark)
    details = sales.line_details(lines, products)
    assert _rows(sales.customer_summary(headers)) == [
        (7, 2, 32.0, D(2021, 1, 5), D(2021, 3, 1)), (8, 1, 30.0, D(2021, 3, 2), D(2021, 3, 2))]
    assert _rows(sales.customer_territories(headers, territories)) == [(7, 1, "North"), (8, 1, "North")]
    assert _rows(sales.monthly_territory_revenue(lines, headers, territories)) == [
        (2021, 1, "North America", 1, 2, 10.0), (2021, 3, "North America", 2, 4, 35.0)]
    assert _rows(sales.category_revenue(details)) == [
        ("Clothing", "Helmets", 1, 1, 1, 20.0), ("Parts", "Bells", 2, 2, 5, 25.0)]
    assert _rows(sales.top_products(lines, products)) == [(1, 100, "Bell", 25.0), (2, 101, "Helmet", 20.0)]
    assert _rows(sales.shipment_timing_summary(sales.order_fulfilment(headers, territories, ships))) == [
        ("Truck", 3, 1, 2, 2 / 3)]
    with_totals = sales.order_fulfilment(headers, territories, ships, extra=("sub_total",))
    assert _rows(sales.salesperson_performance(with_totals)) == [(4, 2, 32.0, 1)]
    assert _rows(sales.referential_audit(headers, lines, territories, ships, products)) == [
        ("order_lines", 14, "orphan_line"), ("order_lines", 14, "unknown_product")]
    assert _rows(sales.customer_cohorts(headers)) == [
        (2021, 1, 2021, 1, 1, 1, 12.0), (2021, 1, 2021, 3, 1, 1, 20.0), (2021, 3, 2021, 3, 1, 1, 30.0)]
