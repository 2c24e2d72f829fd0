"""Queries without reference SQL, checked against brute-force versions over the odd-rows tables."""

import math

import pandas as pd
import pytest

from mercato.plans import customers, delivery, geography, reporting, revenue, reviews, scorecard, sellers
from mercato.sources.marketplace import read_marketplace
from tests.operators_support import components_by_union_find


@pytest.fixture(scope="module")
def m(spark, odd):
    return read_marketplace(spark, odd)


def test_review_order_groups(m):
    pairs = m.order_reviews.select("order_id", "review_id").dropna().distinct().toPandas()
    comp = components_by_union_find(list(pairs.itertuples(index=False, name=None)))
    groups = {}
    for order, root in comp.items():
        groups.setdefault(root, set()).add(order)
    want = {}
    for root, orders in groups.items():
        if len(orders) >= 2:
            ids = set(pairs[pairs.order_id.isin(orders)].review_id)
            for o in orders:
                want[o] = (min(orders), len(orders), len(ids))
    got = {r.order_id: (r.group_id, r.group_orders, r.group_reviews) for r in reviews.review_order_groups(m).collect()}
    assert got == want
    assert len(got) > 0


def test_zip_prefix_coordinates(m):
    g = m.geolocation.toPandas()
    lat = g.geolocation_lat.astype(float)
    lng = g.geolocation_lng.astype(float)
    g["out"] = (lat < -34) | (lat > 6) | (lng < -74) | (lng > -28)
    got = {r.zip_code_prefix: r for r in geography.zip_prefix_coordinates(m).collect()}
    assert len(got) == g.geolocation_zip_code_prefix.nunique()
    for prefix, part in list(g.groupby("geolocation_zip_code_prefix"))[:300]:
        r = got[prefix]
        assert (r.rows, r.rows_outside) == (len(part), int(part.out.sum()))
        inside = part[~part.out]
        if len(inside):
            assert math.isclose(r.lat, float(inside.geolocation_lat.astype(float).mean()), abs_tol=1e-9)
        else:
            assert r.lat is None
        counts = part.geolocation_state.value_counts()
        top = counts[counts == counts.max()].index
        assert r.state == min(top)


def test_delivery_days_percentiles_within_rank_error(m):
    arrived = delivery.arrived_orders(m).join(m.customers.select("customer_id", "customer_state"), "customer_id")
    days = arrived.selectExpr("customer_state AS state", "CAST(delivery_sec / 86400 AS DOUBLE) AS d").toPandas()
    got = {r.state: r for r in delivery.delivery_days_percentiles(m).collect()}
    for state, part in days.groupby("state", dropna=False):
        values = sorted(part.d)
        n = len(values)
        r = got[None if pd.isna(state) else state]
        assert r.orders == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert any(abs(x - v) <= 1e-6 for x in values[lo - 1:hi]), (state, q)


def test_approx_distinct_persons_within_bound(m):
    persons = (
        m.orders.where("order_status = 'delivered'").join(m.customers, "customer_id")
        .selectExpr("trunc(CAST(order_purchase_timestamp AS DATE), 'month') AS month", "customer_unique_id")
        .toPandas().groupby("month").customer_unique_id.nunique()
    )
    for r in customers.approx_monthly_distinct_persons(m).collect():
        e = persons[r.month]
        assert abs(r.persons - e) <= (1 if e < 20 else 0.05 * e)


def test_kpi_scorecard_agrees_with_its_sources(m):
    overview = revenue.revenue_overview(m).head()
    want = {
        "total_gmv": overview.total,
        "avg_order_value": overview.avg_order_value,
        "delivered_orders": m.orders.where("order_status = 'delivered'").count(),
        "on_time_rate_pct": delivery.delivery_overview(m).head().on_time_pct,
        "top_decile_revenue_pct": revenue.seller_concentration(m).where("seller_group = 'Top 10%'").head().revenue_pct,
        "peak_mom_growth_pct": max(r.mom_growth_pct for r in revenue.revenue_growth(m).collect() if r.mom_growth_pct is not None),
        "revenue_multiple": revenue.revenue_growth_multiple(m).head().multiple,
        "repeat_rate_pct": customers.repeat_customer_rate(m).head().repeat_rate_pct,
        "loyal_ltv_multiple": customers.loyal_ltv_multiple(m).head().value,
    }
    assert [tuple(r) for r in scorecard.kpi_scorecard(m).collect()] == list(want.items())


def test_seller_health_transitions_follow_each_sellers_months(m):
    monthly = sellers.seller_health_by_month(m, min_orders=1).select("seller_id", "month", "health_status").collect()
    rank = {"Green": 1, "Yellow": 2, "Red": 3}
    by_seller = {}
    for r in monthly:
        if r.month is not None:
            by_seller.setdefault(r.seller_id, []).append((r.month, r.health_status))
    want = []
    for seller, months in by_seller.items():
        months.sort()
        for (m0, t0), (m1, t1) in zip(months, months[1:]):
            d = rank[t1] - rank[t0]
            want.append((seller, m0, m1, t0, t1, "worse" if d > 0 else "better" if d < 0 else "same"))
    got = [tuple(r) for r in sellers.seller_health_transitions(m, min_orders=1).collect()]
    assert sorted(got) == sorted(want)
    assert want, "the odd-rows tables should give at least one seller two rated months"


def test_refresh_reuses_what_results_share(spark, sf0001, tmp_path, monkeypatch):
    m, out, plans = read_marketplace(spark, sf0001), str(tmp_path / "reports"), {}

    def noted(name, build):
        def built(m, **earlier):
            df = build(m, **earlier)
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
            return df
        return built

    names = ["relationship_audit", "integrity_checks", "monthly_revenue", "revenue_growth", "seller_health_scoring", "seller_health_summary"]
    results = {name: reporting.REFRESH_RESULTS[name] for name in names}
    monkeypatch.setattr(reporting, "REFRESH_RESULTS", {name: noted(name, build) for name, build in results.items()})
    monkeypatch.setattr(reporting, "load_marketplace_tables", lambda *_: spark.range(0))
    reporting.reporting_refresh(spark, sf0001, out).collect()
    for name in ("relationship_audit", "integrity_checks"):
        assert plans[name].count("InMemoryRelation") == 6, "each search for missing parents is done once"
    for name in ("revenue_growth", "seller_health_summary"):
        assert "Join" not in plans[name], "it follows from a written result"
    for name, build in results.items():
        written = reporting.read_result(spark, out, name)
        assert written.dtypes == build(m).dtypes
        assert sorted(written.collect(), key=str) == sorted(build(m).collect(), key=str)


def test_refresh_writes_every_result_again(spark, sf0001, tmp_path):
    m, out = read_marketplace(spark, sf0001), str(tmp_path / "reports")
    counts = {r.result_name: r.rows for r in reporting.reporting_refresh(spark, sf0001, out).collect()}
    assert set(counts) == set(reporting.REFRESH_RESULTS) and len(counts) == 25
    first = reporting.current_run(spark, out)
    for name in ("monthly_revenue", "seller_health_summary", "kpi_scorecard"):
        written = reporting.read_result(spark, out, name).collect()
        assert sorted(written, key=str) == sorted(reporting.REFRESH_RESULTS[name](m).collect(), key=str)
        assert len(written) == counts[name]
    with pytest.raises(Exception, match="missing"):
        reporting.reporting_refresh(spark, str(tmp_path / "missing"), out)
    assert reporting.current_run(spark, out) == first
