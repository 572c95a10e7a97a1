"""Declared schemas of every zone table.

Landing schemas are declared rather than inferred, so a file with a wrong type fails
loudly and the jobs never depend on inference. Output schemas fix the column order
and types of the cleaned and aggregated tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STORES_DDL = (
    "store_id bigint, store_name string, street string, city string, postal_code string, "
    "region string, latitude double, longitude double, store_size_sqm bigint, opening_date date"
)
PRODUCTS_DDL = (
    "product_id bigint, ean string, product_name string, category string, subcategory string, "
    "brand string, unit_price double, unit_size string, vat_rate double, is_active boolean"
)
TRANSACTIONS_DDL = (
    "transaction_id bigint, store_id bigint, product_id bigint, transaction_datetime timestamp_ntz, "
    "quantity bigint, discount_percent double, payment_method string, received_at timestamp_ntz"
)
FEED_LINES_DDL = "file_name string, line_no bigint, line string"

LANDING_DDL = {
    "stores": STORES_DDL,
    "products": PRODUCTS_DDL,
    "pos_transactions": TRANSACTIONS_DDL,
    "pos_feed_lines": FEED_LINES_DDL,
}

SILVER_STORES_DDL = STORES_DDL + ", valid_coordinates boolean, data_quality_score double"
SILVER_PRODUCTS_DDL = PRODUCTS_DDL + ", valid_ean boolean, price_incl_vat double"
ENRICHED_DDL = (
    TRANSACTIONS_DDL
    + ", region string, city string, category string, unit_price double, price_incl_vat double, "
    "subtotal double, discount_amount double, total_amount double, year int, month int, "
    "weekday int, hour int"
)

# Columns each landing table must carry for the jobs to run, with their types.
REQUIRED_COLUMNS = {
    "stores": [
        ("store_id", "bigint"),
        ("city", "string"),
        ("region", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
    ],
    "products": [
        ("product_id", "bigint"),
        ("ean", "string"),
        ("category", "string"),
        ("unit_price", "double"),
        ("vat_rate", "double"),
        ("is_active", "boolean"),
    ],
    "pos_transactions": [
        ("transaction_id", "bigint"),
        ("store_id", "bigint"),
        ("product_id", "bigint"),
        ("transaction_datetime", "timestamp_ntz"),
        ("quantity", "bigint"),
        ("discount_percent", "double"),
    ],
}


# The flat column types the zone tables use.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def struct(ddl: str) -> StructType:
    """A StructType from a flat 'name type, name type' column list (all nullable)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
