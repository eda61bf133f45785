"""Declared schemas of the store's raw extracts and a loader that reads them.

Every table is read with its declared schema (never inferred), so a column whose type
changes upstream fails the read instead of silently changing results. Money is
decimal(18,2); times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADDRESS = (
    "struct<address_id:bigint,label:string,recipient_name:string,line1:string,line2:string,"
    "city:string,region:string,postal_code:string,country_code:string,created_at:timestamp>"
)
REFUND = (
    "struct<refund_id:bigint,order_return_id:bigint,reason_id:smallint,status_id:smallint,"
    "amount:decimal(18,2),gateway_reference:string,requested_at:timestamp,completed_at:timestamp>"
)

DDL = {
    "categories": (
        "category_id bigint, name string, slug string, description string, image_path string, "
        "display_order int, is_active boolean"
    ),
    "products": (
        "product_id bigint, category_id bigint, name string, slug string, sku string, "
        "short_description string, description string, price decimal(18,2), stock_quantity int, "
        "image_path string, secondary_image_path string, is_featured boolean, is_active boolean, "
        "created_at timestamp, updated_at timestamp, stock_version bigint"
    ),
    "discount_codes": (
        "code_id bigint, code string, normalized_code string, discount_kind_id smallint, "
        "value decimal(18,2), minimum_subtotal decimal(18,2), maximum_discount decimal(18,2), "
        "starts_at timestamp, ends_at timestamp, is_active boolean, usage_limit int"
    ),
    "shoppers": (
        "shopper_id string, display_name string, email string, created_at timestamp, phone string, "
        f"email_confirmed boolean, addresses array<{ADDRESS}>"
    ),
    "payment_methods": (
        "method_id bigint, shopper_id string, method_type_id smallint, billing_address_id bigint, "
        "gateway_token string, is_default boolean, created_at timestamp, removed_at timestamp, "
        "card struct<card_brand_id:smallint,last4:string,exp_month:smallint,exp_year:smallint,"
        "cardholder_name:string>, wallet struct<account_email_masked:string>, "
        "bank struct<bank_name:string,account_type:string,account_last4:string>"
    ),
    "shop_orders": (
        "order_id bigint, order_number string, checkout_token string, confirmation_token string, "
        "customer_id string, contact_email string, recipient_name string, ship_line1 string, "
        "ship_line2 string, ship_city string, ship_region string, ship_postal_code string, "
        "ship_country_code string, subtotal decimal(18,2), discount_total decimal(18,2), "
        "shipping_total decimal(18,2), total decimal(18,2), discount_code string, "
        "order_status_id smallint, payment_status_id smallint, created_at timestamp"
    ),
    "order_lines": (
        "line_id bigint, order_id bigint, product_id bigint, sku string, product_name string, "
        "unit_price decimal(18,2), quantity int"
    ),
    "payment_attempts": (
        "attempt_id bigint, order_id bigint, attempt_number smallint, payment_method_id bigint, "
        "amount decimal(18,2), currency_code string, status_id smallint, decline_reason_id smallint, "
        f"gateway_reference string, attempted_at timestamp, refunds array<{REFUND}>"
    ),
    "order_returns": (
        "return_id bigint, return_number string, order_id bigint, reason_id smallint, "
        "status_id smallint, requested_at timestamp, received_at timestamp, closed_at timestamp, "
        "customer_note string, lines array<struct<order_line_id:bigint,quantity:int>>"
    ),
    "status_history": (
        "history_id bigint, order_id bigint, from_status_id smallint, to_status_id smallint, "
        "reason_id smallint, changed_by string, changed_at timestamp, note string"
    ),
    "carts": (
        "cart_id string, shopper_id string, session_key string, signed_in_shopper_id string, "
        "discount_code string, updated_at timestamp, checkout_token string, ship_country_code string, "
        "submitted_at timestamp, lines array<struct<product_id:bigint,quantity:int>>"
    ),
    "status_requests": (
        "request_id bigint, order_id bigint, expected_status_id smallint, new_status_id smallint, "
        "requested_by string, reason_id smallint, note string, requested_at timestamp"
    ),
    "product_edits": (
        "edit_id bigint, product_id bigint, read_version bigint, name string, price decimal(18,2), stock_quantity int, "
        "is_featured boolean, is_active boolean, edited_at timestamp"
    ),
    "cart_updates": "request_id bigint, cart_id string, product_id bigint, quantity int, requested_at timestamp",
    "checkout_forms": (
        "cart_id string, contact_email string, recipient_name string, ship_line1 string, ship_line2 string, "
        "ship_city string, ship_region string, ship_postal_code string"
    ),
    "removal_requests": (
        "request_id bigint, product_id bigint, code_id bigint, category_id bigint, shopper_id string, requested_at timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

STORE_TABLES = [
    "categories", "products", "discount_codes", "shoppers", "payment_methods", "shop_orders",
    "order_lines", "payment_attempts", "order_returns", "status_history", "carts", "status_requests",
]

# Key column of each table: unique, or shared only by identical copies of a row.
KEY_COLUMN = {
    "categories": "category_id", "products": "product_id", "discount_codes": "code_id",
    "shoppers": "shopper_id", "payment_methods": "method_id", "shop_orders": "order_id",
    "order_lines": "line_id", "payment_attempts": "attempt_id", "order_returns": "return_id",
    "status_history": "history_id", "carts": "cart_id", "status_requests": "request_id",
    "product_edits": "edit_id", "cart_updates": "request_id", "checkout_forms": "cart_id", "removal_requests": "request_id",
    "documents": "doc_id",
}

# Tables whose rows may arrive more than once as identical copies (at-least-once delivery).
REPEATING_TABLES = {"payment_attempts", "status_history", "carts"}


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(DDL[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(DDL[name]).parquet(table_path(root, name))


def schema_mismatches(spark: SparkSession, root: str, name: str) -> list[str]:
    """Differences between the file's own schema and the declared one (footer read only)."""
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    problems = []
    for field in schema_of(name).fields:
        if field.name not in found:
            problems.append(f"{name}.{field.name}: missing")
        elif found[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"{name}.{field.name}: {found[field.name].simpleString()} "
                f"!= {field.dataType.simpleString()}"
            )
    return problems


class Store:
    """Lazily opened tables of one store extract folder: ``Store(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let later readers of the table see ``rows``; the extract stays as it is."""
        self._frames[name] = rows

    def __getattr__(self, name: str) -> DataFrame:
        if name in DDL:
            return self.table(name)
        raise AttributeError(name)
