"""Declared schemas of the nine marketplace tables.

Each table has an explicit Spark schema (never inferred), its primary key where it has one,
the string length limits the import enforces, and the file stem it is stored under.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STR = StringType()
INT = IntegerType()
TS = TimestampNTZType()
MONEY = DecimalType(10, 2)
COORD = DecimalType(18, 15)


@dataclass(frozen=True)
class TableSpec:
    """What the import knows about one table."""

    name: str
    stem: str
    columns: tuple[tuple[str, DataType], ...]
    key: tuple[str, ...]
    limits: dict[str, int]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


# String length limits of the declared schema: ids 50, status and payment type 20,
# city and category names 100, state codes 2, review titles 255.
ID, STATUS, NAME, STATE, TITLE = 50, 20, 100, 2, 255

TABLES: dict[str, TableSpec] = {
    "customers": TableSpec(
        "customers",
        "customers",
        (
            ("customer_id", STR),
            ("customer_unique_id", STR),
            ("customer_zip_code_prefix", INT),
            ("customer_city", STR),
            ("customer_state", STR),
        ),
        ("customer_id",),
        {"customer_id": ID, "customer_unique_id": ID, "customer_city": NAME, "customer_state": STATE},
    ),
    "orders": TableSpec(
        "orders",
        "shop_orders",
        (
            ("order_id", STR),
            ("customer_id", STR),
            ("order_status", STR),
            ("order_purchase_timestamp", TS),
            ("order_approved_at", TS),
            ("order_delivered_carrier_date", TS),
            ("order_delivered_customer_date", TS),
            ("order_estimated_delivery_date", TS),
        ),
        ("order_id",),
        {"order_id": ID, "customer_id": ID, "order_status": STATUS},
    ),
    "order_items": TableSpec(
        "order_items",
        "order_items",
        (
            ("order_id", STR),
            ("order_item_id", INT),
            ("product_id", STR),
            ("seller_id", STR),
            ("shipping_limit_date", TS),
            ("price", MONEY),
            ("freight_value", MONEY),
        ),
        ("order_id", "order_item_id"),
        {"order_id": ID, "product_id": ID, "seller_id": ID},
    ),
    "order_payments": TableSpec(
        "order_payments",
        "order_payments",
        (
            ("order_id", STR),
            ("payment_sequential", INT),
            ("payment_type", STR),
            ("payment_installments", INT),
            ("payment_value", MONEY),
        ),
        ("order_id", "payment_sequential"),
        {"order_id": ID, "payment_type": STATUS},
    ),
    "order_reviews": TableSpec(
        "order_reviews",
        "order_reviews",
        (
            ("review_id", STR),
            ("order_id", STR),
            ("review_score", INT),
            ("review_comment_title", STR),
            ("review_comment_message", STR),
            ("review_creation_date", TS),
            ("review_answer_timestamp", TS),
        ),
        (),
        {"review_id": ID, "order_id": ID, "review_comment_title": TITLE},
    ),
    "products": TableSpec(
        "products",
        "products",
        (
            ("product_id", STR),
            ("product_category_name", STR),
            ("product_name_length", INT),
            ("product_description_length", INT),
            ("product_photos_qty", INT),
            ("product_weight_g", INT),
            ("product_length_cm", INT),
            ("product_height_cm", INT),
            ("product_width_cm", INT),
        ),
        ("product_id",),
        {"product_id": ID, "product_category_name": NAME},
    ),
    "sellers": TableSpec(
        "sellers",
        "sellers",
        (
            ("seller_id", STR),
            ("seller_zip_code_prefix", INT),
            ("seller_city", STR),
            ("seller_state", STR),
        ),
        ("seller_id",),
        {"seller_id": ID, "seller_city": NAME, "seller_state": STATE},
    ),
    "geolocation": TableSpec(
        "geolocation",
        "geolocation",
        (
            ("geolocation_zip_code_prefix", INT),
            ("geolocation_lat", COORD),
            ("geolocation_lng", COORD),
            ("geolocation_city", STR),
            ("geolocation_state", STR),
        ),
        (),
        {"geolocation_city": NAME, "geolocation_state": STATE},
    ),
    "product_category_translation": TableSpec(
        "product_category_translation",
        "product_category_translation",
        (
            ("product_category_name", STR),
            ("product_category_name_english", STR),
        ),
        ("product_category_name",),
        {"product_category_name": NAME, "product_category_name_english": NAME},
    ),
}

# Source headers that arrive misspelt, mapped to the declared column names.
HEADER_ALIASES: dict[str, str] = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Two-letter state code columns: trailing blanks are insignificant, as in a CHAR(2) column.
STATE_COLUMNS = ("customer_state", "seller_state", "geolocation_state")

# Declared foreign keys: name, child table, child column, parent table (parent key is its key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("fk_orders_customers", "orders", "customer_id", "customers"),
    ("fk_items_orders", "order_items", "order_id", "orders"),
    ("fk_items_products", "order_items", "product_id", "products"),
    ("fk_items_sellers", "order_items", "seller_id", "sellers"),
    ("fk_payments_orders", "order_payments", "order_id", "orders"),
    ("fk_reviews_orders", "order_reviews", "order_id", "orders"),
)
