"""Approximate reports stay within their error bounds of the exact answers."""

from collections import defaultdict

from tablewright.plans import atm
from tests.oracle import data_dir, duckdb_rows


def _within(estimates, exact):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact if exact[k]]
    close = sum(e <= 0.05 for e in errors)
    assert close >= 0.95 * len(errors)
    assert max(errors, default=0) <= 0.10


def test_distinct_cardholders_estimate(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        got = {r["atm_id"]: (r["cardholders_estimate"], r["transactions"]) for r in atm.atm_distinct_cardholders_approx(spark, base).collect()}
        exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(base, atm.EXACT_CARDHOLDERS_SQL)}
        _within({k: v[0] for k, v in got.items()}, {k: v[0] for k, v in exact.items()})
        assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in exact.items()}


def test_amount_quantiles_rank_error(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        amounts = defaultdict(list)
        for type_id, amount in duckdb_rows(base, atm.VALID_AMOUNTS_SQL):
            amounts[type_id].append(amount)
        got = atm.atm_amount_quantiles_approx(spark, base).collect()
        assert {r["type_id"] for r in got} == set(amounts)
        for r in got:
            values = sorted(amounts[r["type_id"]])
            n = len(values)
            assert r["transactions"] == n
            for q, v in ((0.5, r["p50_amount"]), (0.9, r["p90_amount"])):
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks, "estimate must be one of the amounts"
                assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)
