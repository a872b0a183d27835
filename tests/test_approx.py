"""Approximate dashboards stay within their error bounds of the exact answers."""

from __future__ import annotations

from tests.compare import duck_rows

from emporia.plans import dashboards


def _within(est, exact, rel):
    return exact <= 100 and est == exact or abs(est - exact) <= rel * exact


def test_distinct_buyers(spark, sf_mid):
    _, exact = duck_rows(sf_mid, """
        SELECT i.product_id, count(DISTINCT o.customer_id) FROM order_items i
        JOIN (SELECT DISTINCT order_id, customer_id, status FROM shop_orders) o ON o.order_id = i.order_id
        WHERE o.status NOT IN ('cancelled', 'refunded') GROUP BY 1""")
    got = {r.product_id: r.buyers_est for r in dashboards.approx_distinct_buyers_per_product(spark, sf_mid).collect()}
    assert set(got) == {p for p, _ in exact}
    ok = [abs(got[p] - n) <= 0.05 * n for p, n in exact]
    assert sum(ok) >= 0.99 * len(ok)
    assert all(abs(got[p] - n) <= 0.15 * n for p, n in exact)


def test_monthly_active(spark, sf_mid):
    _, exact = duck_rows(sf_mid, """
        SELECT CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE), a.city, count(DISTINCT o.customer_id)
        FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN addresses a ON a.address_id = o.address_id
        WHERE o.status NOT IN ('cancelled', 'refunded') GROUP BY 1, 2""")
    got = {(r.month, r.city): r.customers_est
           for r in dashboards.approx_monthly_active_customers(spark, sf_mid).collect()}
    assert set(got) == {(m, c) for m, c, _ in exact}
    assert all(abs(got[(m, c)] - n) <= 0.10 * n for m, c, n in exact)


def test_percentiles_rank_error(spark, sf_mid):
    _, totals = duck_rows(sf_mid, """
        SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE), CAST(total_amount AS DOUBLE)
        FROM (SELECT DISTINCT * FROM shop_orders) WHERE status NOT IN ('cancelled', 'refunded')""")
    by_month = {}
    for m, v in totals:
        by_month.setdefault(m, []).append(v)
    for r in dashboards.approx_order_value_percentiles(spark, sf_mid).collect():
        values = sorted(by_month[r.month])
        assert r.orders_count == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(1 for x in values if x <= v) / len(values)
            assert abs(share - q) <= 0.01 or v in values and abs(
                sum(1 for x in values if x < v) / len(values) - q) <= 0.01 + 1 / len(values)


def test_top_products(spark, sf_mid):
    _, exact = duck_rows(sf_mid, "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1")
    n = sum(c for _, c in exact)
    got = [(r.product_id, r.lines_est) for r in dashboards.approx_top_products(spark, sf_mid).collect()]
    counts = dict(exact)
    assert got[0][0] == 1 and len(got) <= 20
    heavy = {p for p, c in exact if c >= 0.02 * n}
    assert heavy <= {p for p, _ in got}
    assert all(counts[p] >= 0.005 * n and abs(est - counts[p]) <= 0.001 * n for p, est in got)


def one_sketch_per_group(result):
    """The plan keeps a group's sketch in one column and reads its rows once."""
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("hll_sketch_agg") == 1 and "approx_count_distinct" not in plan and "count(distinct" not in plan


def test_monthly_active_keeps_one_sketch_per_group(spark, sf_small):
    assert one_sketch_per_group(dashboards.approx_monthly_active_customers(spark, sf_small))


def test_distinct_buyers_keep_one_sketch_per_group(spark, sf_small):
    assert one_sketch_per_group(dashboards.approx_distinct_buyers_per_product(spark, sf_small))
