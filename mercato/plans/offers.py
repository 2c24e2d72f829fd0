"""What persons buy after what, and what to offer them next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import SECONDS_PER_DAY, as_decimal, money, percent, ratio, seconds_between
from mercato.plans.facts import by_order, categorised_products, delivered_orders
from mercato.sources.marketplace import Marketplace

PERSON = "customer_unique_id"
#: Products that a list of offers holds beyond those asked for, to make up for what the person has already.
SPARE = 100
#: Price levels with a list of their own, besides those of the cheapest products.
LEVELS = 200


def _delivered_to_persons(m: Marketplace) -> DataFrame:
    known = m.customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON)
    return delivered_orders(m).select("order_id", "customer_id", "order_purchase_timestamp").join(known, "customer_id").drop("customer_id")


def follow_up_categories(m: Marketplace) -> DataFrame:
    """Per pair of categories, how often persons buy the second in the order after one with the first.

    Each delivered order of a person and their next one are a step, which counts once for every
    category of the first with every category of the next. `share_pct` is the share of all steps from orders with
    `category`; days and prices are means over the pair's steps, prices by item.
    """
    items = m.order_items.select("order_id", "product_id", "price").join(categorised_products(m), "product_id")
    baskets = by_order(items.select("order_id", "category", "price")).groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price")
    ).groupBy("order_id").agg(F.collect_list(F.struct("category", "n", "price")).alias("basket"))
    next_order = Window.partitionBy(PERSON).orderBy("order_purchase_timestamp", "order_id")
    steps = baskets.join(_delivered_to_persons(m), "order_id").select(
        "basket", "order_purchase_timestamp",
        F.lead("basket").over(next_order).alias("next_basket"), F.lead("order_purchase_timestamp").over(next_order).alias("next_purchase"),
    ).where(F.col("next_basket").isNotNull())
    # The empty category stands for the step itself, and so counts all steps of a category.
    step = F.lit(None).cast("struct<category: string, n: bigint, price: decimal(20,2)>")
    pairs = steps.select(
        seconds_between("order_purchase_timestamp", "next_purchase").alias("seconds"), F.explode("basket").alias("a"), "next_basket"
    ).select("seconds", "a", F.explode(F.array_append(F.col("next_basket").cast("array<struct<category: string, n: bigint, price: decimal(20,2)>>"), step)).alias("b"))
    per_pair = pairs.groupBy(F.col("a.category").alias("category"), F.col("b.category").alias("next_category")).agg(
        F.count(F.lit(1)).alias("steps"), F.sum("seconds").alias("seconds"),
        F.sum("a.n").alias("n"), F.sum("a.price").alias("price"), F.sum("b.n").alias("next_n"), F.sum("b.price").alias("next_price"))
    all_steps = F.max(F.when(F.col("next_category").isNull(), F.col("steps"))).over(Window.partitionBy("category"))
    return per_pair.withColumn("all_steps", all_steps).where(F.col("next_category").isNotNull()).select(
        "category", "next_category", "steps",
        percent("steps", "all_steps").alias("share_pct"),
        money(as_decimal("seconds", 28, 6) / as_decimal(F.col("steps") * SECONDS_PER_DAY, 20, 0)).alias("avg_days"),
        ratio("price", "n").alias("avg_price"),
        ratio("next_price", "next_n").alias("avg_next_price"),
    )


def _offer_lists(products: DataFrame, size: int) -> tuple[list[float], list[list[str]]]:
    """Price levels in ascending order, and for each the best `size` products that cost no more.

    The prices of the `size` cheapest products are levels of their own, so a list that is
    shorter holds every product below the next level. The driver gets `size` rows per level, however many products there are.
    """
    cheapest = [r.mean for r in products.select("mean").orderBy("mean").limit(size).collect()]
    shares = [i / LEVELS for i in range(1, LEVELS + 1)]
    levels = sorted({*cheapest, *(products.agg(F.percentile_approx("mean", shares, 10 * LEVELS)).head()[0] or [])})
    best = Window.partitionBy("level").orderBy(F.col("score").desc(), "product_id")
    placed = products.withColumn("level", F.size(F.filter(F.lit(levels).cast("array<double>"), lambda x: x < F.col("mean"))))
    top = placed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size).select("level", "score", "product_id").collect()
    found, lists = [[] for _ in levels], []
    for r in top:
        found[r.level].append((-r.score, r.product_id))
    so_far = []
    for new in found:
        so_far = sorted(so_far + new)[:size]
        lists.append([product for _, product in so_far])
    return levels, lists


def follow_up_offers(m: Marketplace, n: int = 10, split: str = "2018-04-01") -> DataFrame:
    """For each person who bought before `split`, the `n` best products to offer next: customer_unique_id, offer_rank, product_id.

    Only products that the person doesn't have, and that cost less on average than what they
    bought, are offered; all of them if there are fewer than `n`. A product scores by how often it was sold, and more so by
    how often persons came back for it after an earlier purchase. Nothing from `split` on counts.

    Products are ranked once per price level, not once per person: a person takes the list of the
    highest level below their own mean price, without what they have. Persons who have so many listed products
    that too few remain are matched with all products.
    """
    orders = _delivered_to_persons(m).where(F.col("order_purchase_timestamp") < F.lit(split).cast("timestamp_ntz"))
    sold = m.order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id", (F.col("price") * 100).cast("long").alias("cents"))
    pairs = sold.join(orders, "order_id").groupBy(PERSON, "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents"), F.min("order_purchase_timestamp").alias("first")).checkpoint()
    # Means of whole cents, divided once, are equal whenever they should be.
    persons = pairs.groupBy(PERSON).agg((F.sum("cents") / F.sum("n")).alias("mean"), F.min("first").alias("started"))
    came_back = F.count_if(F.col("first") > F.col("started"))
    products = pairs.join(persons.select(PERSON, "started"), PERSON).groupBy("product_id").agg(
        (F.sum("cents") / F.sum("n")).alias("mean"), (F.sum("n") + came_back).alias("score")).checkpoint()

    size = n + SPARE
    levels, lists = _offer_lists(products, size)
    spark = pairs.sparkSession
    # At most `size` products for each price level.
    listed = spark.createDataFrame(list(enumerate(lists, start=1)), "level int, list array<string>")
    names = spark.createDataFrame([(p,) for p in sorted({p for x in lists for p in x})], "product_id string")
    has = pairs.join(F.broadcast(names), "product_id").groupBy(PERSON).agg(F.collect_list("product_id").alias("has"))
    level = F.size(F.filter(F.lit(levels).cast("array<double>"), lambda x: x < F.col("mean")))
    offered = persons.select(PERSON, "mean", level.alias("level")).join(F.broadcast(listed), "level").join(has, PERSON, "left").select(
        PERSON, "mean", F.array_except("list", F.coalesce("has", F.array().cast("array<string>"))).alias("offers"), (F.size("list") == size).alias("cut"))
    short = F.col("cut") & (F.size("offers") < n)
    first = offered.where(~short).select(PERSON, F.posexplode(F.slice("offers", 1, n)).alias("place", "product_id"))

    everything = offered.where(short).select(PERSON, F.col("mean").alias("own")).join(products, F.col("mean") < F.col("own"))
    order = Window.partitionBy(PERSON).orderBy(F.col("score").desc(), "product_id")
    rest = everything.join(pairs.select(PERSON, "product_id"), [PERSON, "product_id"], "left_anti").withColumn(
        "place", F.row_number().over(order) - 1).where(F.col("place") < n)
    both = first.unionByName(rest.select(PERSON, "place", "product_id"))
    return both.select(PERSON, (F.col("place") + 1).cast("int").alias("offer_rank"), "product_id")
