"""Results worked out by hand for the six-order marketplace in `fixtures`."""

import datetime as dt
from decimal import Decimal as D

import pytest

import pyarrow.parquet as pq

from mercato import jobs
from mercato.plans import cube, customers, delivery, revenue, reviews, sellers, service_levels
from tests.fixtures import frame, hand_marketplace, ts


@pytest.fixture(scope="module")
def m(spark):
    return hand_marketplace(spark)


def test_revenue_overview_weights_order_total_per_item(m):
    r = revenue.revenue_overview(m).first()
    assert (r.total, r.avg_order_value, r.total_orders, r.active_sellers) == (D("400.00"), D("72.50"), 6, 3)
    assert revenue.revenue_overview(m, grain="order").first().avg_order_value == D("66.67")


def test_delivery_overview_null_estimate_is_neither(m):
    r = delivery.delivery_overview(m).first()
    assert (r.total_delivered, r.on_time, r.late, r.on_time_pct) == (4, 1, 2, D("25.00"))


def test_worst_delivery_sellers_counts_item_rows(m):
    rows = {r.seller_id: r for r in delivery.worst_delivery_sellers(m, min_orders=1).collect()}
    s1 = rows["s1"]
    assert (s1.total_orders, s1.late_orders, s1.late_pct) == (2, 2, D("50.00"))


def test_delivery_time_buckets_inclusive_edges(m):
    got = [(r.delivery_bucket, r.orders) for r in delivery.delivery_time_buckets(m).collect()]
    assert got == [("1. Within 1 week", 1), ("3. 2-3 weeks", 2), ("4. 3-4 weeks", 1)]


def test_repeat_customer_rate_by_person(m):
    r = customers.repeat_customer_rate(m).first()
    assert (r.total_customers, r.repeat_customers, r.repeat_rate_pct) == (4, 1, D("25.00"))


def test_delay_vs_reviews_buckets(m):
    got = [(r.delivery_status, r.orders, r.avg_review_score) for r in reviews.delay_vs_reviews(m).collect()]
    assert got == [("1. 7+ days early", 1, D("5.00")), ("3. Up to 7 days late", 2, D("1.50")),
                   ("4. 7+ days late", 1, D("3.00"))]


def test_revenue_growth_lags_by_row(m):
    got = [(r.month, r.revenue, r.prev_month_revenue, r.mom_growth_pct, r.running_total)
           for r in revenue.revenue_growth(m).collect()]
    assert got == [
        (dt.date(2017, 1, 1), D("180.00"), None, None, D("180.00")),
        (dt.date(2017, 3, 1), D("120.00"), D("180.00"), D("-33.33"), D("300.00")),
        (dt.date(2018, 8, 1), D("60.00"), D("120.00"), D("-50.00"), D("360.00")),
    ]


def test_frequency_cohorts_count_item_rows(m):
    got = [(r.frequency_segment, r.customers) for r in customers.customer_frequency_cohorts(m).collect()]
    assert got == [("1 order", 2), ("2 orders", 1), ("3 orders", 1)]


def test_seller_health_fan_out(m):
    rows = {r.seller_id: r for r in sellers.seller_health_detail(m, min_orders=1).collect()}
    assert (rows["s1"].total_revenue, rows["s1"].avg_review_score, rows["s1"].late_delivery_pct,
            rows["s1"].health_status) == (D("210.00"), D("2.67"), D("200.00"), "Red")
    assert (rows["s2"].total_revenue, rows["s2"].avg_review_score, rows["s2"].late_delivery_pct,
            rows["s2"].health_status) == (D("90.00"), None, D("100.00"), "Red")
    assert (rows["s3"].total_revenue, rows["s3"].avg_review_score, rows["s3"].late_delivery_pct,
            rows["s3"].health_status) == (D("60.00"), D("3.00"), D("0.00"), "Yellow")
    assert [rows[s].revenue_rank for s in ("s1", "s2", "s3")] == [1, 2, 3]


def test_order_grain_removes_review_fan_out(m):
    rows = {r.seller_id: r for r in sellers.seller_metrics_order_grain(m, min_orders=1).collect()}
    assert rows["s1"].total_revenue == D("180.00")
    assert rows["s1"].late_delivery_pct == D("50.00")


def test_categories_keep_untranslated_source_name(m):
    got = {r.category: r.revenue for r in revenue.top_categories(m).collect()}
    assert got == {"housewares": D("180.00"), "toys": D("120.00"), "cat_s3": D("60.00")}


def test_category_delivery_penalty_counts_each_category_order_once(m):
    # o1 (two housewares items, on time, one 5) and o2 (late, scores 1 and 2) remain; o3 has no
    # review, o4 never arrived, o5 is canceled and o6 has no estimate.
    got = [tuple(r) for r in reviews.category_delivery_penalty(m).collect()]
    assert got == [("housewares", 1, 2, D("5.00"), D("1.50"), D("0.00"), D("100.00"), D("3.50"))]


def test_freight_share_by_state_sums_items_per_order(m):
    # o1, o2, o3 and o6 arrived with items: 330.00 of items, 6.00 of freight, 68 days and 1 second.
    got = [tuple(r) for r in delivery.freight_share_by_state(m).collect()]
    assert got == [("SP", 4, D("330.00"), D("6.00"), D("1.79"), D("1.50"), D("17.00"), D("50.00"))]


def test_row_counts_match_the_files(spark, sf001):
    stems = {"orders": "shop_orders", "category_translation": "product_category_translation"}
    got = {r["table_name"]: r["rows"] for r in jobs.table_row_counts(spark, sf001).collect()}
    assert len(got) == 8
    for name, rows in got.items():
        assert rows == pq.read_metadata(f"{sf001}/{stems.get(name, name)}.parquet").num_rows


def test_growth_between_two_months(m):
    assert revenue.revenue_growth_multiple(m, "2017-01-15", "2017-03-01").collect() == [
        (dt.date(2017, 1, 1), dt.date(2017, 3, 1), D("180.00"), D("120.00"), D("0.67"))]
    assert revenue.revenue_growth_multiple(m, "2017-02-01", "2017-03-01").head().multiple is None


def test_peak_growth_months(m):
    # January 180, March 120, August 60
    want = [(dt.date(2017, 3, 1), 120, 180, D("-33.33")), (dt.date(2018, 8, 1), 60, 120, D("-50.00"))]
    assert revenue.peak_growth_months(m).collect() == want
    assert revenue.peak_growth_months(m, n=1).collect() == want[:1]


def test_loyalty_multiples_of_single_purchases(m):
    # one item: u3 spent 30, u5 60; two: u1 150; three: u2 120
    got = [(r.frequency_segment, float(r.ltv_multiple), float(r.price_multiple)) for r in customers.loyalty_value_multiple(m).collect()]
    assert got == [("1 order", 1, 1), ("2 orders", 3.33, 1.67), ("3 orders", 2.67, 0.89)]


def test_penalty_of_late_delivery(m):
    # scores: 5 where a week early, 3 in the last bucket
    assert reviews.delay_review_penalty(m).collect() == [("1. 7+ days early", "4. 7+ days late", 2, 0)]


def test_tiers_share_the_revenue_of_scored_sellers(m):
    # s1 (210) and s2 (90) are Red, s3 (60) is Yellow
    assert sellers.health_tier_revenue_share(m, min_orders=1).collect() == [("Yellow", 1, 60, D("16.67")), ("Red", 2, 300, D("83.33"))]


def test_actions_for_sellers(m):
    got = {r.seller_id: (r.revenue_rank, r.investigate, r.monitor, r.protect) for r in sellers.seller_action_list(m, min_orders=1, tiles=3).collect()}
    assert got == {"s1": (1, True, False, True), "s2": (2, True, False, False), "s3": (3, False, True, False)}


def test_order_grain_counts_each_order_once(m):
    # o2 has two reviews, of which the higher score stays
    got = {r.category: tuple(r)[1:] for r in reviews.category_reviews(m, grain="order").select("category", "avg_review_score").collect()}
    assert got == {"housewares": (D("3.50"),), "toys": (4,), "cat_s3": (3,)}
    late = {r.delivery_status: (r.orders, r.avg_review_score) for r in reviews.delay_vs_reviews(m, grain="order").collect()}
    assert late["3. Up to 7 days late"] == (1, 2)  # o3 has no review
    ranked = [(r.seller_id, r.total_revenue, r.avg_order_value, r.revenue_rank) for r in sellers.seller_ranking(m, min_orders=1, grain="order").collect()]
    assert ranked == [("s1", 180, 90, 1), ("s2", 120, 60, 2), ("s3", 60, 60, 3)]


def test_top_products_by_items(m):
    assert revenue.top_products(m, 2).collect() == [("ps1", 4), ("ps2", 2)]


def test_later_reviews_replace_stored_ones(spark, tmp_path):
    def review(key, score, answered):
        return (key, "o", score, None, None, ts("2018-01-01"), ts(answered) if answered else None)

    first = frame(spark, "order_reviews", [review("a", 1, "2018-01-02"), review("a", 2, None), review("b", 3, "2018-01-05")])
    later = frame(spark, "order_reviews", [review("a", 5, "2018-01-03"), review("b", 1, "2018-01-04"), review("c", 4, None), review("c", 4, None)])
    path = str(tmp_path / "reviews")

    def stored(batch):
        return {r.review_id: r.review_score for r in reviews.upsert_reviews(batch, path).collect()}

    assert stored(first) == {"a": 1, "b": 3}
    for _ in range(2):
        assert stored(later) == {"a": 5, "b": 3, "c": 4}


def test_limits_of_buckets_and_segments(m):
    # delivered after 7, 17, a second over 14, and 30 days, and persons with 2, 3, 1 and 1 items
    assert [tuple(r)[:2] for r in delivery.delivery_time_buckets(m, [(14, "two weeks")], "more").collect()] == [("more", 3), ("two weeks", 1)]
    assert {r.delivery_status: r.orders for r in reviews.delay_vs_reviews(m, buckets=[(0, "in time")], beyond="late").collect()} == {"in time": 1, "late": 3}
    assert {r.frequency_segment: r.customers for r in customers.customer_frequency_cohorts(m, cap=2).collect()} == {"1 order": 2, "2+ orders": 2}


def test_return_by_delay_counts_from_first_delivery(m):
    # u2's first order came exactly 7 days late; the next purchase followed 33 days after it.
    got = [tuple(r) for r in customers.return_by_delay(m).collect()]
    assert got == [("3. Up to 7 days late", 33, 1, 1, 100.0)]


def test_sales_cube_counts_each_order_once_in_totals(spark, m):
    # o1 also sells an item of another category and seller.
    more = m.order_items.unionByName(frame(spark, "order_items", [("o1", 3, "ps2", "s2", ts("2017-01-01"), D("40"), D("1"))]))
    rows = cube.sales_cube(m.replace(order_items=more)).collect()
    (every,) = [r for r in rows if r.level == "all"]
    assert (every.revenue, every.orders, every.persons, every.sellers, every.late_orders, every.avg_order_value) == (D("400.00"), 5, 4, 3, 2, D("80.00"))
    assert {r.category: (r.revenue, r.orders, r.late_orders) for r in rows if r.level == "category"} == {
        "housewares": (D("180.00"), 2, 1), "toys": (D("160.00"), 3, 1), "cat_s3": (D("60.00"), 1, 0)}
    assert len({r.level for r in rows}) == 8


def test_sla_breach_ends_when_old_orders_leave_the_window(spark, m):
    # Day of delivery in January 2017, and whether it was late; made up for the test.
    days = [(1, True), (2, True), (11, False), (12, True), (13, True)]
    orders = frame(spark, "orders", [
        (f"d{d}", "c1", "delivered", ts("2016-12-01"), None, None, ts(f"2017-01-{d:02}"), ts("2016-12-31" if late else "2017-02-01")) for d, late in days])
    items = frame(spark, "order_items", [(f"d{d}", n, "ps1", "s1", ts("2017-01-01"), D("1"), D("1")) for d, _ in days for n in (1, 2)])
    got = service_levels.seller_sla_breaches(m.replace(orders=orders, order_items=items), days=10, min_orders=2, max_late_pct=50)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("s1", ts("2017-01-02"), ts("2017-01-11"), 1, 1, D("100.00")),
        ("s1", ts("2017-01-13"), None, 1, 1, D("66.67")),
    ]
