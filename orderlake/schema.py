"""Typed and all-string schemas for order records, and the known values of their fields."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_SCHEMA = StructType(
    [
        StructField("transaction", StringType()),
        StructField("order_date", DateType()),
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("country", StringType()),
        StructField("product_id", LongType()),
        StructField("product_category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DecimalType(10, 2)),
        StructField("payment_method", StringType()),
        StructField("order_status", StringType()),
    ]
)
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)
ORDER_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ORDER_SCHEMA
)
ORDER_TEXT_DDL = ", ".join(f"{name} string" for name in ORDER_FIELDS)

# Maximum length, in code points, of each string field in the raw table.
TEXT_WIDTHS = {
    "transaction": 20,
    "customer_name": 100,
    "country": 50,
    "product_category": 50,
    "payment_method": 50,
    "order_status": 20,
}

FACT_FIELDS = (
    "transaction",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "total_amount",
    "payment_method",
    "order_status",
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("partition_id", LongType()),
        StructField("msg_offset", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("payload", BinaryType()),
    ]
)
POSITION_FIELDS = ("partition_id", "msg_offset")

# The countries the shop sells in, and the placeholder for all others.
COUNTRIES = ("US", "UK", "Canada", "France", "Denmark", "Australia")
UNKNOWN_COUNTRY = "unknown"

# Order fulfilment statuses.
PROCESSING = "Processing"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"

# Data type for all sums of order amounts.
REVENUE_TYPE = "decimal(31,2)"
