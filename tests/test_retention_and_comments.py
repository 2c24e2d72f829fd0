"""Offers for a next purchase and terms of complaints. All orders and reviews are made up for the tests."""

import random
import re
import unicodedata
from collections import defaultdict
from fractions import Fraction

import pytest

from mercato.plans import offers
from mercato.plans.reviews import complaint_terms
from tests.fixtures import frame, hand_marketplace, ts


def shop(spark, purchases):
    """A marketplace of (person, day, status, [(product, price)])."""
    orders, customers, items = [], [], []
    for k, (person, day, status, lines) in enumerate(purchases):
        orders.append((f"o{k}", f"c{k}", status, ts(day), None, None, None, None))
        customers.append((f"c{k}", person, 1, "x", "SP"))
        items += [(f"o{k}", i, product, "s", ts(day), price, 0) for i, (product, price) in enumerate(lines)]
    return hand_marketplace(spark).replace(
        orders=frame(spark, "orders", orders), customers=frame(spark, "customers", customers),
        order_items=spark.createDataFrame(items, "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, p int, f int")
        .selectExpr("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "cast(p as decimal(10,2)) as price", "cast(f as decimal(10,2)) as freight_value"))


@pytest.mark.parametrize("spare", [0, 3, 100])
def test_offers_are_new_cheaper_and_as_many_as_there_are(spark, monkeypatch, spare):
    monkeypatch.setattr(offers, "SPARE", spare)
    monkeypatch.setattr(offers, "LEVELS", 5)
    rng = random.Random(1)
    purchases = [
        (rng.choice([None, *(f"u{i}" for i in range(60))]), rng.choice(["2018-01-05", "2018-02-07", "2018-05-01"]), rng.choice(["delivered"] * 5 + ["shipped"]),
         [(rng.choice([None, *(f"p{i % 40}" for i in range(60))]), rng.randint(1, 30)) for _ in range(rng.randint(0, 4))]) for _ in range(200)]
    purchases += [("greedy", "2018-01-01", "delivered", [(f"p{i}", 25) for i in range(38)]), ("poor", "2018-01-01", "delivered", [("p1", 1)])]
    products, persons = defaultdict(list), defaultdict(dict)
    for person, day, status, lines in purchases:
        for product, price in lines:
            if person and product and status == "delivered" and day < "2018-04-01":
                products[product].append(price)
                persons[person].setdefault(product, []).append(price)
    mean = {p: Fraction(sum(x), len(x)) for p, x in products.items()}
    got = defaultdict(list)
    for r in offers.follow_up_offers(shop(spark, purchases), n=4).orderBy("customer_unique_id", "offer_rank").collect():
        got[r.customer_unique_id].append(r.product_id)
        assert r.offer_rank == len(got[r.customer_unique_id])
    assert set(got) <= set(persons)
    for person, has in persons.items():
        prices = [x for bought in has.values() for x in bought]
        suitable = {p for p, m in mean.items() if m < Fraction(sum(prices), len(prices)) and p not in has}
        assert len(got[person]) == min(4, len(suitable)) == len(set(got[person])), person
        assert set(got[person]) <= suitable


def test_products_that_persons_come_back_for_are_offered_first(spark):
    first = [(f"u{i}", "2018-01-01", "delivered", [("once", 5)]) for i in range(6)]
    back = [(f"v{i}", day, "delivered", [(product, 5)]) for i in range(4) for day, product in (("2018-01-01", "start"), ("2018-02-01", "again"))]
    m = shop(spark, first + back + [("rich", "2018-01-01", "delivered", [("dear", 99)])])
    offered = [r.product_id for r in offers.follow_up_offers(m, n=2).where("customer_unique_id = 'rich'").orderBy("offer_rank").collect()]
    assert offered == ["again", "once"]
    assert offers.follow_up_offers(shop(spark, [("a", "2018-06-01", "delivered", [("p", 1)])])).collect() == []


def test_steps_between_orders(spark):
    m = hand_marketplace(spark)
    assert offers.follow_up_categories(m).collect() == [("housewares", "toys", 1, 100, 50, 15, 90)]


def test_terms_ignore_accents_case_and_what_separates_words(spark):
    texts = [("NÃO   chegou!", 1), ("não, chegou... não chegou", 2), ("chegou não", 5), ("", 1), ("123 ?!", 4), ("한글 ok", 3), ("İ x", None), (None, 1), ("ok", 5)]
    rows = [(f"r{i}", "o", score, None, text, ts("2018-01-01"), None) for i, (text, score) in enumerate(texts)]
    want, count, bad = defaultdict(lambda: [0, 0]), 0, 0
    for text, score in texts:
        if text is None or score is None:
            continue
        bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).lower()
        words = re.findall(r"[^\W\d_]+", bare)
        count, bad = count + 1, bad + (score <= 2)
        for term in {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}:
            want[term][0] += 1
            want[term][1] += score <= 2
    reviews = frame(spark, "order_reviews", rows + rows[:3])
    got = {r.term: r for r in complaint_terms(reviews).collect()}
    assert {t: [r.reviews, r.negative_reviews] for t, r in got.items()} == want
    assert (float(got["nao chegou"].lift), float(got["nao chegou"].negative_pct)) == (round(count / bad, 2), 100)
    assert all(r.lift is None for r in complaint_terms(reviews.where("review_score > 2")).collect())
    assert complaint_terms(reviews.where("false")).collect() == []
