"""Declared schemas of every feed and table, with their load keys and limits.

Each table is described once here; the loaders, validators and reports all
read these specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
LINE_TOTAL = DecimalType(11, 2)
SUM_MONEY = DecimalType(38, 2)
MEAN_MONEY = DecimalType(38, 6)

STR = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TS = TimestampNTZType()
DATE_TYPE = DateType()

LAYERS = ("source", "bronze", "silver", "gold", "control")


def struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """One table: where it lives, its columns and the keys the loads use."""

    layer: str
    name: str
    schema: StructType
    load_key: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    surrogate_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class FeedSpec:
    """A raw feed as delivered: its columns, load key and declared text widths."""

    name: str
    schema: StructType
    load_key: tuple[str, ...]
    widths: dict[str, int]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def table(self) -> str:
        """Name of the feed's table in a data folder."""
        return f"src_{self.name}"

    @property
    def leading_key(self) -> str:
        return self.load_key[0]

    @property
    def second_key(self) -> str | None:
        return self.load_key[1] if len(self.load_key) > 1 else None


# Feed columns in delivery order, with the text widths the bronze tables
# declare (characters, trailing spaces not counted).
CUSTOMERS = FeedSpec(
    "customers",
    struct(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", STR),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    ("customer_id",),
    {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 10,
    },
)

ORDERS = FeedSpec(
    "orders",
    struct(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", STR),
        ("order_approved_at", STR),
        ("order_delivered_carrier_date", STR),
        ("order_delivered_customer_date", STR),
        ("order_estimated_delivery_date", STR),
    ),
    ("order_id",),
    {
        "order_id": 50,
        "customer_id": 50,
        "order_status": 50,
        "order_purchase_timestamp": 50,
        "order_approved_at": 50,
        "order_delivered_carrier_date": 50,
        "order_delivered_customer_date": 50,
        "order_estimated_delivery_date": 50,
    },
)

ORDER_ITEMS = FeedSpec(
    "order_items",
    struct(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", STR),
        ("price", STR),
        ("freight_value", STR),
    ),
    ("order_id", "order_item_id"),
    {
        "order_id": 50,
        "product_id": 50,
        "seller_id": 50,
        "shipping_limit_date": 50,
        "price": 20,
        "freight_value": 20,
    },
)

PRODUCTS = FeedSpec(
    "products",
    struct(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", DOUBLE),
        ("product_length_cm", DOUBLE),
        ("product_height_cm", DOUBLE),
        ("product_width_cm", DOUBLE),
    ),
    ("product_id",),
    {"product_id": 50, "product_category_name": 100},
)

PAYMENTS = FeedSpec(
    "payments",
    struct(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", STR),
    ),
    ("order_id", "payment_sequential"),
    {"order_id": 50, "payment_type": 50, "payment_value": 20},
)

FEEDS: dict[str, FeedSpec] = {
    f.name: f for f in (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS, PAYMENTS)
}
FEED_ORDER = ("customers", "orders", "order_items", "products", "payments")

LINEAGE = (("ingestion_timestamp", TS), ("source_system", STR))
SOURCE_SYSTEM_WIDTH = 50
DEFAULT_SOURCE_SYSTEM = "csv_feed"

# Column defaults (SQL expressions) used when an insert omits an audit column.
AUDIT_DEFAULTS = {
    "ingestion_timestamp": "localtimestamp()",
    "source_system": f"'{DEFAULT_SOURCE_SYSTEM}'",
    "cleaned_at": "localtimestamp()",
}


def _source(feed: FeedSpec) -> TableSpec:
    return TableSpec("source", feed.name, feed.schema, feed.load_key, (), dict(feed.widths))


def _bronze(feed: FeedSpec) -> TableSpec:
    schema = StructType(list(feed.schema.fields) + [StructField(n, t, True) for n, t in LINEAGE])
    widths = dict(feed.widths, source_system=SOURCE_SYSTEM_WIDTH)
    return TableSpec("bronze", f"bronze_{feed.name}", schema, feed.load_key, (), widths)


SOURCE_TABLES = {name: _source(f) for name, f in FEEDS.items()}
BRONZE_TABLES = {name: _bronze(f) for name, f in FEEDS.items()}

# Declared text widths; a column has the same one in every layer.
TEXT_WIDTHS = {column: width for feed in FEEDS.values() for column, width in feed.widths.items()}


def _with_widths(tables: dict[str, TableSpec]) -> dict[str, TableSpec]:
    texts = {name: [f.name for f in t.schema.fields if f.dataType == STR] for name, t in tables.items()}
    return {name: replace(t, widths={c: TEXT_WIDTHS[c] for c in texts[name]}) for name, t in tables.items()}


SILVER_TABLES = {
    "customers": TableSpec(
        "silver",
        "customers_clean",
        struct(
            ("customer_id", STR),
            ("customer_unique_id", STR),
            ("customer_zip_code_prefix", STR),
            ("customer_city", STR),
            ("customer_state", STR),
            ("cleaned_at", TS),
        ),
        ("customer_id",),
        ("customer_id",),
    ),
    "orders": TableSpec(
        "silver",
        "orders_clean",
        struct(
            ("order_id", STR),
            ("customer_id", STR),
            ("order_status", STR),
            ("order_purchase_timestamp", TS),
            ("order_approved_at", TS),
            ("order_delivered_carrier_date", TS),
            ("order_delivered_customer_date", TS),
            ("order_estimated_delivery_date", TS),
            ("cleaned_at", TS),
        ),
        ("order_id",),
        ("order_id",),
    ),
    "order_items": TableSpec(
        "silver",
        "order_items_clean",
        struct(
            ("order_id", STR),
            ("order_item_id", INT),
            ("product_id", STR),
            ("seller_id", STR),
            ("shipping_limit_date", TS),
            ("price", MONEY),
            ("freight_value", MONEY),
            ("cleaned_at", TS),
        ),
        ("order_id", "order_item_id"),
    ),
    "products": TableSpec(
        "silver",
        "products_clean",
        struct(
            ("product_id", STR),
            ("product_category_name", STR),
            ("product_name_lenght", INT),
            ("product_weight_g", DOUBLE),
            ("product_length_cm", DOUBLE),
            ("product_height_cm", DOUBLE),
            ("product_width_cm", DOUBLE),
            ("cleaned_at", TS),
        ),
        ("product_id",),
        ("product_id",),
    ),
    "payments": TableSpec(
        "silver",
        "payments_clean",
        struct(
            ("order_id", STR),
            ("payment_sequential", INT),
            ("payment_type", STR),
            ("payment_installments", INT),
            ("payment_value", MONEY),
            ("cleaned_at", TS),
        ),
        ("order_id", "payment_sequential"),
    ),
}

GOLD_TABLES = {
    "dim_customers": TableSpec(
        "gold",
        "dim_customers",
        struct(
            ("customer_key", LONG),
            ("customer_id", STR),
            ("customer_city", STR),
            ("customer_state", STR),
        ),
        ("customer_id",),
        surrogate_key="customer_key",
    ),
    "dim_products": TableSpec(
        "gold",
        "dim_products",
        struct(
            ("product_key", LONG),
            ("product_id", STR),
            ("product_category_name", STR),
            ("product_weight_g", DOUBLE),
        ),
        ("product_id",),
        surrogate_key="product_key",
    ),
    "fact_sales": TableSpec(
        "gold",
        "fact_sales",
        struct(
            ("sales_key", LONG),
            ("order_id", STR),
            ("product_key", LONG),
            ("price", MONEY),
            ("freight_value", MONEY),
            ("total_amount", LINE_TOTAL),
        ),
        ("order_id", "product_key"),
        surrogate_key="sales_key",
    ),
    "fact_orders": TableSpec(
        "gold",
        "fact_orders",
        struct(
            ("order_key", LONG),
            ("order_id", STR),
            ("customer_key", LONG),
            ("order_status", STR),
            ("order_purchase_timestamp", TS),
            ("order_delivered_customer_date", TS),
        ),
        ("order_id",),
        surrogate_key="order_key",
    ),
}
SILVER_TABLES, GOLD_TABLES = _with_widths(SILVER_TABLES), _with_widths(GOLD_TABLES)
GOLD_ORDER = ("dim_customers", "dim_products", "fact_sales", "fact_orders")

WATERMARK = TableSpec(
    "control",
    "pipeline_watermark",
    struct(("table_name", STR), ("last_load_date", TS), ("load_type", STR)),
    ("table_name",),
    ("table_name",),
)
RUN_LOG = TableSpec(
    "control",
    "pipeline_log",
    struct(
        ("log_id", LONG),
        ("pipeline_name", STR),
        ("start_time", TS),
        ("end_time", TS),
        ("rows_processed", LONG),
        ("status", STR),
        ("error_message", STR),
    ),
    primary_key=("log_id",),
)
CONTROL_TABLES = {"watermark": WATERMARK, "log": RUN_LOG}

# Names under which the layers record themselves in the run log.
LAYER_JOB_NAMES = {
    "bronze": "bronze.usp_load_bronze",
    "silver": "silver.usp_load_silver",
    "gold": "gold.usp_load_gold",
}


def all_tables() -> list[TableSpec]:
    return (
        list(SOURCE_TABLES.values())
        + list(BRONZE_TABLES.values())
        + list(SILVER_TABLES.values())
        + list(GOLD_TABLES.values())
        + [WATERMARK, RUN_LOG]
    )
