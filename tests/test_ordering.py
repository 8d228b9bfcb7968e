"""Row order of the sorted reports (the SQL comparison ignores order)."""


from tablewright.plans import epidemic, sales
from tests.oracle import data_dir

ODD = data_dir("odd")


def _none_last_desc(values):
    present = [v for v in values if v is not None]
    return present == sorted(present, reverse=True) and values[len(present):] == [None] * (len(values) - len(present))


def test_series_sorted_by_location_then_date(spark):
    for job in (epidemic.epi_series, epidemic.epi_case_fatality, epidemic.epi_infection_rate):
        keys = [(r["location"], r["date"]) for r in job(spark, ODD).collect()]
        assert keys == sorted(keys)


def test_daily_vaccinations_sorted(spark):
    keys = [(r["location"], r["date"]) for r in epidemic.epi_daily_vaccinations(spark, ODD).collect()]
    assert keys == sorted(keys)


def test_peaks_highest_first_nulls_last(spark):
    for job, col in [
        (epidemic.epi_peak_infection, "peak_pct"),
        (epidemic.epi_peak_deaths, "peak_pct"),
        (epidemic.epi_peak_deaths_countries, "peak_pct"),
        (epidemic.epi_peak_deaths_groups, "peak_deaths"),
        (epidemic.epi_peak_deaths_continent, "peak_deaths"),
    ]:
        assert _none_last_desc([r[col] for r in job(spark, ODD).collect()]), job.__name__


def test_global_daily_sorted_by_date(spark):
    dates = [r["date"] for r in epidemic.epi_global_daily(spark, ODD).collect()]
    assert dates == sorted(dates)


def test_peak_vaccinations_sorted_by_location(spark):
    locs = [r["location"] for r in epidemic.epi_peak_vaccinations(spark, ODD).collect()]
    assert locs == sorted(locs)


def test_top_products_ranked(spark):
    rows = sales.sales_top_products(spark, ODD).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["revenue"], r["product_id"]) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == 10
