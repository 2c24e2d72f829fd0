"""Postcode-prefix geography: cleaned coordinates, one point per prefix, and delivery distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import SECONDS_PER_DAY
from mercato.functions.text import city_key
from mercato.plans.facts import arrived_orders, by_order
from mercato.sources.marketplace import Marketplace

# Bounding box of the country, in degrees: points outside are recording errors.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -28.0)
EARTH_RADIUS_KM = 6371.0


def geolocation_cleanup(m: Marketplace) -> DataFrame:
    """Distinct (prefix, folded city, state, lat, lng) with the number of raw rows behind each.

    The city is folded once per distinct spelling (a small table) and joined back, so the
    Python step runs over spellings, not over every coordinate row.
    """
    g = m.geolocation
    spellings = g.select("geolocation_city").distinct().withColumn("city_key", city_key(F.col("geolocation_city")))
    keyed = g.join(spellings, "geolocation_city")
    return keyed.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        "city_key",
        F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def zip_prefix_coordinates(m: Marketplace) -> DataFrame:
    """One point per postcode prefix: the mean of its rows inside the country's bounds, and
    the prefix's most frequent state (ties by smallest).

    Means are exact decimal sums over a count, converted to double at the end.
    """
    g = m.geolocation
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    outside = (lat < LAT_RANGE[0]) | (lat > LAT_RANGE[1]) | (lng < LNG_RANGE[0]) | (lng > LNG_RANGE[1])
    inside = F.coalesce(~outside, F.lit(False))
    per_state = g.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.coalesce(outside, F.lit(False)), 1)).alias("n_out"),
        F.sum(F.when(inside, lat)).alias("lat_sum"),
        F.sum(F.when(inside, lng)).alias("lng_sum"),
        F.count(F.when(inside, 1)).alias("n_in"),
    )
    per_prefix = per_state.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("n").alias("rows"),
        F.sum("n_out").alias("rows_outside"),
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lng_sum").alias("lng_sum"),
        F.sum("n_in").alias("n_in"),
        F.min_by("geolocation_state", F.struct((-F.col("n")).alias("neg"), F.col("geolocation_state"))).alias("state"),
    )

    def mean(total: str) -> Column:
        return F.try_divide(F.col(total), F.col("n_in").cast("decimal(20,0)")).cast("double")

    return per_prefix.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("rows").cast("long").alias("rows"),
        F.col("rows_outside").cast("long").alias("rows_outside"),
        mean("lat_sum").alias("lat"),
        mean("lng_sum").alias("lng"),
        "state",
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def delivery_distance_by_seller(m: Marketplace) -> DataFrame:
    """Per seller, mean great-circle distance to its customers and mean delivery days over
    distinct (seller, order) pairs of arrived orders whose two prefixes have coordinates.

    The coordinate table has one row per postcode prefix, so it is small; adaptive execution
    broadcasts it to both joins once its measured size is under the broadcast threshold, and
    shuffles otherwise. Sellers are joined before the orders, so that the sums per seller are
    taken within each task first and a seller with a large share of all items doesn't meet in one.
    """
    coords = zip_prefix_coordinates(m).where(F.col("lat").isNotNull()).select("zip_code_prefix", "lat", "lng")
    c_coords = coords.toDF("customer_zip_code_prefix", "c_lat", "c_lng")
    s_coords = coords.toDF("seller_zip_code_prefix", "s_lat", "s_lng")
    orders = (
        arrived_orders(m)
        .select("order_id", "customer_id", "delivery_sec")
        .join(m.customers.select("customer_id", "customer_zip_code_prefix"), "customer_id")
        .join(c_coords, "customer_zip_code_prefix")
    )
    sellers = m.sellers.select("seller_id", "seller_zip_code_prefix").join(s_coords, "seller_zip_code_prefix")
    pairs = by_order(m.order_items.select("order_id", "seller_id").join(sellers, "seller_id")).distinct()
    units = pairs.join(orders, "order_id").withColumn(
        "km", haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    )
    return units.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.avg("km").alias("avg_distance_km"),
        (F.sum("delivery_sec") / F.count(F.lit(1)) / F.lit(SECONDS_PER_DAY)).cast("double").alias("avg_delivery_days"),
    )
