"""Predictive jobs with Spark ML: review and delivery risk, review text scores, revenue
forecast and customer segments.

Features are built with DataFrame aggregations; training runs on Spark ML estimators, which
fit on partitioned data (trees by distributed histograms, linear models by distributed
gradient steps). Models train on orders purchased before a cutoff and score later ones, so
quality is always measured on unseen, later data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.expressions import SECONDS_PER_DAY, is_arrived, month_index, month_of, seconds_between
from mercato.llm.stored import stored
from mercato.plans.facts import delivered_orders, items_per_order
from mercato.plans.reviews import dedupe_reviews
from mercato.sources.marketplace import Marketplace

CUTOFF = "2018-04-01"


def _days(a: str, b: str):
    return (seconds_between(a, b) / F.lit(SECONDS_PER_DAY)).cast("double")


def _order_features(m: Marketplace) -> DataFrame:
    """Per order: item, price, freight and seller counts, and purchase-time facts."""
    items = m.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").cast("double").alias("price_sum"),
        F.sum("freight_value").cast("double").alias("freight_sum"),
        F.min("seller_id").alias("lead_seller"),
    )
    o = m.orders
    return o.join(items, "order_id", "left").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date", "lead_seller",
        F.coalesce("n_items", F.lit(0)).cast("double").alias("n_items"),
        F.coalesce("n_sellers", F.lit(0)).cast("double").alias("n_sellers"),
        F.coalesce("price_sum", F.lit(0.0)).alias("price_sum"),
        F.coalesce("freight_sum", F.lit(0.0)).alias("freight_sum"),
        F.coalesce(_days("order_purchase_timestamp", "order_approved_at"), F.lit(-1.0)).alias("approval_days"),
        F.coalesce(_days("order_purchase_timestamp", "order_estimated_delivery_date"), F.lit(-1.0)).alias("promised_days"),
        F.dayofweek("order_purchase_timestamp").cast("double").alias("weekday"),
        F.month("order_purchase_timestamp").cast("double").alias("month_of_year"),
        F.hour("order_purchase_timestamp").cast("double").alias("hour"),
        (F.col("order_purchase_timestamp") < F.to_timestamp_ntz(F.lit(CUTOFF))).alias("is_train"),
    )


def _with_earlier_late_share(orders: DataFrame, keys: dict[str, str], prior: float = 20.0) -> DataFrame:
    """`orders` with, for each column in `keys`, the late share of training orders that share its value and were bought on earlier days.

    `keys` names the new column of each. Shares lean towards that of all earlier training orders,
    which counts as `prior` orders. An order's own label and later ones never reach its shares.
    Labels are first summed per value and day, so the running sums pass over one row for each.
    """
    late, trained = F.sum(F.when(F.col("is_train"), F.col("label"))), F.count_if("is_train")

    def before(column: str, *within: str):
        days = Window.partitionBy(*within or [F.lit(0)]).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(days), F.lit(0))

    # One row for each day of the calendar.
    overall = orders.groupBy("day").agg(late.alias("_late"), trained.alias("_n")).select(
        "day", F.coalesce(F.try_divide(before("_late"), before("_n")), F.lit(0.0)).alias("_overall"))
    orders = orders.join(overall, "day")
    for key, name in keys.items():
        per_day = orders.groupBy(key, "day").agg(late.alias("_late"), trained.alias("_n"), F.first("_overall").alias("_all"))
        share = (before("_late", key) + F.lit(prior) * F.col("_all")) / (before("_n", key) + F.lit(prior))
        orders = orders.join(per_day.select(key, "day", share.alias(name)), [key, "day"], "left")
    return orders.drop("_overall")


def _fit_gbt(train: DataFrame, score: DataFrame, features: list[str], label: str, out: str) -> DataFrame:
    # Missing values become -1, a value no real feature takes, which trees can split off.
    train, score = train.fillna(-1.0, subset=features), score.fillna(-1.0, subset=features)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    return model.transform(score).select("order_id", vector_to_array("probability")[1].alias(out))


def negative_review_model(m: Marketplace) -> DataFrame:
    """P(negative review) for arrived orders purchased from the cutoff, trained on earlier ones.

    The label is the order's kept review (latest answered) scoring 2 or less; review columns
    are never used as features. Delay against the estimate dominates review outcomes, so the
    model is a logistic regression on the signed logarithm of the delay (a missing estimate
    counted as the earliest) and its late part; with positive weights it ranks orders by
    delay, which other order features were found not to improve on later orders.
    """
    kept = dedupe_reviews(m.order_reviews, "order_id").where(F.col("review_score").isNotNull()).select(
        "order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
    delay = _days("order_estimated_delivery_date", "order_delivered_customer_date")
    arrived = m.orders.where(is_arrived())
    known = F.coalesce(delay, arrived.agg(F.min(delay)).scalar(), F.lit(0.0))
    base = (
        arrived
        .select("order_id", (F.signum(known) * F.log1p(F.abs(known))).alias("log_delay"),
                (F.col("order_purchase_timestamp") < F.to_timestamp_ntz(F.lit(CUTOFF))).alias("is_train"))
        .withColumn("late_part", F.greatest(F.col("log_delay"), F.lit(0.0)))
        .join(kept, "order_id")
    )
    stages = [
        VectorAssembler(inputCols=["log_delay", "late_part"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(base.where("is_train"))
    return model.transform(base.where("NOT is_train")).select(
        "order_id", vector_to_array("probability")[1].alias("p_negative"))


def late_delivery_features(m: Marketplace) -> DataFrame:
    """Arrived orders with an estimate: whether each was late, and what was known at its approval.

    That is times, promise, items, prices, freight, locations, and how often earlier orders of the
    customer's state, the lead seller and the seller's state were late.
    """
    labelled = m.orders.where(is_arrived() & F.col("order_estimated_delivery_date").isNotNull()).select(
        "order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("label"))
    base = (
        _order_features(m).join(labelled, "order_id")
        .join(m.customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id", "left")
        .join(m.sellers.select(F.col("seller_id").alias("lead_seller"), "seller_state", "seller_zip_code_prefix"),
              "lead_seller", "left")
        .withColumn("same_state", (F.col("customer_state") == F.col("seller_state")).cast("double"))
        .withColumn("zip_gap", F.abs(F.col("customer_zip_code_prefix") - F.col("seller_zip_code_prefix")).cast("double"))
        # Orders to be scored all see the whole training period.
        .withColumn("day", F.least(F.col("order_purchase_timestamp").cast("date"), F.to_date(F.lit(CUTOFF))))
    ).checkpoint()
    return _with_earlier_late_share(base, {
        "customer_state": "state_late_share", "seller_state": "seller_state_late_share", "lead_seller": "seller_late_share"})


def late_delivery_model(m: Marketplace) -> DataFrame:
    """P(delivery after the estimate) for arrived orders purchased from the cutoff, learned from earlier ones
    and from what was known at approval (see `late_delivery_features`)."""
    base = late_delivery_features(m)
    features = ["state_late_share", "seller_late_share", "seller_state_late_share", "promised_days", "approval_days",
                "n_items", "n_sellers", "price_sum", "freight_sum", "weekday", "month_of_year", "hour",
                "same_state", "zip_gap"]
    return _fit_gbt(base.where("is_train"), base.where("NOT is_train"), features, "label", "p_late")


def review_text_score_model(m: Marketplace, cutoff: str = CUTOFF) -> DataFrame:
    """Predict the review score (1-5) from title and message text.

    Reviews with text created before `cutoff` train a TF-IDF + multinomial logistic
    regression; every review with text gets a predicted score, and `split` tells which ones
    the model has not seen.
    """
    text = F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), F.coalesce("review_comment_message", F.lit("")))
    reviews = m.order_reviews.where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", "review_score", text.alias("text"),
        (F.col("review_creation_date") < F.to_timestamp_ntz(F.lit(cutoff))).alias("is_train"),
    ).where(F.length(F.trim("text")) > 0)
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, family="multinomial")
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^\\p{L}\\p{N}]+", minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        lr,
    ]
    # Regularisation is chosen on a validation share of the training period.
    search = TrainValidationSplit(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0]).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        trainRatio=0.8, seed=7,
    )
    data = reviews.withColumn("label", F.col("review_score").cast("double"))
    model = search.fit(data.where("is_train")).bestModel
    return model.transform(data).select(
        "review_id", "order_id", "review_score",
        F.col("prediction").cast("int").alias("predicted_score"),
        F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("held_out")).alias("split"),
    )


def revenue_forecast(m: Marketplace, horizon: int = 3) -> DataFrame:
    """Forecast delivered monthly revenue for the `horizon` months after the last month in the data.

    Fits a log-linear trend over all months with revenue, each weighted by its orders, so that
    the thin months at both ends count for little, and extrapolates. Returns the fitted
    history and the forecast months.
    """
    per_order = items_per_order(m.order_items).join(
        delivered_orders(m).select("order_id", month_of("order_purchase_timestamp").alias("month")), "order_id")
    months = per_order.groupBy("month").agg(F.sum("price_sum").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    full = months.where("revenue > 0")
    first, last = full.agg(F.min("month")).scalar(), months.agg(F.max("month")).scalar()
    data = full.select(
        "month", "revenue", "orders", last.alias("last"),
        (month_index("month") - month_index(first)).cast("double").alias("t"),
        F.log(F.col("revenue").cast("double")).alias("y"),
    )
    assembler = VectorAssembler(inputCols=["t"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="y", weightCol="orders").fit(assembler.transform(data))
    steps = data.agg((month_index(F.max("last")) - month_index(F.min("month"))).cast("double").alias("t_last"), F.max("last").alias("last"))
    future = steps.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"), "t_last", "last").select(
        F.add_months("last", F.col("k")).alias("month"), (F.col("t_last") + F.col("k")).alias("t"))
    fitted = model.transform(assembler.transform(data.select("month", "t", "revenue")))
    ahead = model.transform(assembler.transform(future)).withColumn("revenue", F.lit(None).cast("decimal(38,2)"))
    return fitted.unionByName(ahead).select(
        "month",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.round(F.exp("prediction"), 2).cast("decimal(38,2)").alias("forecast_revenue"),
        F.col("revenue").isNull().alias("is_forecast"),
    ).orderBy("month")


def customer_segments(m: Marketplace, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster persons by recency, frequency and spend (RFM) of delivered orders with KMeans.

    Recency is days from the person's last purchase to the last purchase in the data.
    Features are log-scaled and standardised before clustering; segments are numbered by
    mean spend, highest first.
    """
    per_order = items_per_order(m.order_items).join(
        delivered_orders(m).select("order_id", "customer_id", "order_purchase_timestamp"), "order_id"
    ).join(m.customers.select("customer_id", "customer_unique_id"), "customer_id").where(
        F.col("customer_unique_id").isNotNull())
    # Scaling and clustering read the persons many times; the orders are joined and grouped for them once.
    persons = stored(per_order.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("price_sum").alias("monetary"),
    ), "persons")
    rfm = persons.withColumn("end", persons.agg(F.max("last")).scalar()).select(
        "customer_unique_id",
        _days("last", "end").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(38,2)").alias("monetary"),
    )
    feats = rfm.select(
        "*",
        F.log1p("recency_days").alias("r"), F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.col("monetary").cast("double")).alias("m"),
    )
    stages = [VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]
    clustered = Pipeline(stages=stages).fit(feats).transform(feats)
    order = clustered.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("spend"))
    order = order.select("cluster", F.row_number().over(Window.orderBy(F.col("spend").desc())).alias("segment"))
    return clustered.join(F.broadcast(order), "cluster").select(
        "customer_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment"))
