"""Model quality on later, unseen orders against simple rankings, at sf0.01."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercato.functions.expressions import is_arrived
from mercato.plans import models
from mercato.plans.reviews import dedupe_reviews
from mercato.sources.marketplace import read_marketplace


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    labels = np.asarray(labels)
    n1 = labels.sum()
    n0 = len(labels) - n1
    return float((ranks[labels == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


@pytest.fixture(scope="module")
def m(spark, sf001):
    return read_marketplace(spark, sf001)


def test_negative_review_model_ranks_at_least_as_well_as_delay(m):
    got = models.negative_review_model(m).toPandas()
    assert got.p_negative.between(0, 1).all()
    kept = dedupe_reviews(m.order_reviews, "order_id").where("review_score IS NOT NULL").selectExpr(
        "order_id", "CAST(review_score <= 2 AS INT) AS y").toPandas()
    delay = m.orders.selectExpr(
        "order_id", "CAST(order_delivered_customer_date - order_estimated_delivery_date AS DECIMAL(18,6)) AS d").toPandas()
    d = got.merge(kept, on="order_id").merge(delay, on="order_id")
    expected = m.orders.where(is_arrived()).where("order_purchase_timestamp >= timestamp_ntz'2018-04-01'").join(
        dedupe_reviews(m.order_reviews, "order_id").where("review_score IS NOT NULL"), "order_id").count()
    assert len(got) == expected == len(d)
    baseline = auc(d.d.astype(float).fillna(-1e18), d.y)
    assert auc(d.p_negative, d.y) >= baseline - 0.01


def test_negative_review_model_tells_very_late_orders_apart(m):
    """Some later orders are made to arrive 70 to 370 days after the estimate."""
    very_late = "order_purchase_timestamp >= timestamp_ntz'2018-04-01' AND crc32(order_id) % 10 = 0 AND order_delivered_customer_date IS NOT NULL"
    orders = m.orders.withColumn("order_delivered_customer_date", F.expr(
        f"IF({very_late}, order_estimated_delivery_date + make_dt_interval(70 + crc32(order_id) % 301), order_delivered_customer_date)"))
    got = models.negative_review_model(m.replace(orders=orders)).join(orders.where(very_late), "order_id").selectExpr(
        "p_negative", "datediff(order_delivered_customer_date, order_estimated_delivery_date) AS days").dropna().toPandas()
    by_days = got.groupby("days").p_negative.mean()
    assert len(by_days) > 5 and by_days.is_monotonic_increasing and by_days.is_unique


def test_late_delivery_model_beats_state_late_share(m):
    got = models.late_delivery_model(m).toPandas()
    lab = (m.orders.where(is_arrived() & F.col("order_estimated_delivery_date").isNotNull())
           .join(m.customers, "customer_id", "left")
           .selectExpr("order_id", "customer_state",
                       "CAST(order_delivered_customer_date > order_estimated_delivery_date AS INT) AS y",
                       "order_purchase_timestamp < timestamp_ntz'2018-04-01' AS train").toPandas())
    share = lab[lab.train].groupby("customer_state", dropna=False).y.mean()
    d = got.merge(lab, on="order_id")
    assert len(d) == len(got) == int((~lab.train).sum())
    assert auc(d.p_late, d.y) >= auc(d.customer_state.map(share).fillna(-1), d.y) - 0.01


def test_review_text_model_not_worse_than_majority(m):
    got = models.review_text_score_model(m).toPandas()
    held = got[got.split == "held_out"]
    assert len(held) > 0
    majority = held.review_score.value_counts(normalize=True).max()
    assert (held.predicted_score == held.review_score).mean() >= majority - 0.02


def test_revenue_forecast_extends_history(m):
    got = models.revenue_forecast(m).toPandas()
    ahead = got[got.is_forecast]
    assert len(ahead) == 3
    assert (ahead.forecast_revenue.astype(float) > 0).all()
    assert got[~got.is_forecast].revenue.notna().all()


def test_customer_segments_cover_every_person_once(m):
    got = models.customer_segments(m).toPandas()
    persons = (m.orders.where("order_status = 'delivered'").join(m.order_items, "order_id", "left_semi")
               .join(m.customers, "customer_id").where("customer_unique_id IS NOT NULL")
               .select("customer_unique_id").distinct().count())
    assert len(got) == got.customer_unique_id.nunique() == persons
    assert sorted(got.segment.unique()) == [1, 2, 3, 4]


def test_late_shares_come_from_earlier_orders_alone(m):
    """Each order's shares equal those counted by hand over the training orders bought on earlier days."""
    got = models.late_delivery_features(m).select(
        "order_id", "day", "is_train", "label", "seller_state", "seller_state_late_share").toPandas()
    train = got[got.is_train]
    picked = got[got.seller_state.notna()].sort_values("order_id").iloc[::97]
    assert len(picked) > 20
    for row in picked.itertuples():
        earlier = train[train.day < row.day]
        overall = earlier.label.mean() if len(earlier) else 0.0
        same = earlier[earlier.seller_state == row.seller_state].label
        assert row.seller_state_late_share == pytest.approx((same.sum() + 20 * overall) / (len(same) + 20))
