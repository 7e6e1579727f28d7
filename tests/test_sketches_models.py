"""Approximate reports against exact answers, and models against basic guarantees."""

import math

from ledgerflow.operators.cleaning import SALES_SQL
from ledgerflow.plans import reports
from tests.conftest import duck


def _exact(tables_dir, body):
    return duck(tables_dir).sql(f"WITH sales AS ({SALES_SQL}) {body}").fetchall()


def test_distinct_customers_within_bounds(spark, tables_dir):
    exact = dict((d, (s, c)) for d, s, c in _exact(
        tables_dir, "SELECT sale_date, count(*), count(DISTINCT Customer_ID) FROM sales GROUP BY 1"))
    got = reports.approx_daily_distinct_customers(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        sales, n = exact[r.sale_date]
        assert r.sales == sales
        if n < 100:
            assert r.customers_est == n
        else:
            assert abs(r.customers_est - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, tables_dir):
    values = {}
    for cat, rev in _exact(tables_dir, "SELECT lower(trim(Category)), Revenue FROM sales"):
        values.setdefault(cat, []).append(rev)
    got = reports.approx_revenue_quantiles(spark, tables_dir).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.category])
        n = len(vs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters(spark, tables_dir):
    rows = _exact(tables_dir, "SELECT Product_ID, count(*) / sum(count(*)) OVER () FROM sales GROUP BY 1")
    share = dict(rows)
    got = {r.Product_ID: r.share_est for r in reports.heavy_hitter_products(spark, tables_dir).collect()}
    for p, s in share.items():
        if s >= 0.01:
            assert p in got
        if s < 0.008:
            assert p not in got
    for p, est in got.items():
        assert abs(est - share[p]) <= 0.002


def test_sample_rows_are_sales_and_sizes_plausible(spark, small_dir):
    import collections

    sales = collections.Counter(_exact(small_dir, "SELECT Transaction_ID, Customer_ID, sale_date, Revenue FROM sales"))
    sample = collections.Counter(tuple(r) for r in reports.stratified_sample_monthly(spark, small_dir).collect())
    for row, k in sample.items():
        assert k <= sales[row]
    per_month = collections.Counter((r[2].year, r[2].month) for r in sales.elements())
    got_month = collections.Counter((r[2].year, r[2].month) for r in sample.elements())
    for m, n in per_month.items():
        assert abs(got_month[m] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_models(spark, small_dir):
    seg = reports.customer_segments_kmeans(spark, small_dir).collect()
    customers = _exact(small_dir, "SELECT count(DISTINCT Customer_ID) FROM sales")[0][0]
    assert len(seg) == customers and len({r.Customer_ID for r in seg}) == customers
    assert {r.segment for r in seg} <= set(range(4))
    fc = reports.daily_revenue_forecast(spark, small_dir).collect()
    assert [r.days_ahead for r in sorted(fc, key=lambda r: r.sale_date)] == list(range(1, 31))
    assert all(math.isfinite(r.forecast_revenue) for r in fc)
    m = reports.discount_propensity_model(spark, small_dir).collect()[0]
    assert m.train_rows > 0 and m.test_rows > 0 and 0.0 <= m.auc <= 1.0
    # Held-out accuracy is at least that of always guessing the majority class, up to noise.
    assert m.accuracy >= max(m.base_rate, 1 - m.base_rate) - 0.1
