"""Gold layer: the order fact table and the customer and product dimensions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlake.functions.measures import total_amount
from orderlake.schema import FACT_FIELDS

CUSTOMER_ATTRIBUTES = ("customer_name", "country")
PRODUCT_ATTRIBUTES = ("product_category",)


class Gold(NamedTuple):
    """A consistent snapshot of the three gold tables."""

    dim_customer: DataFrame
    dim_product: DataFrame
    fct_order: DataFrame


def with_total_amount(orders: DataFrame) -> DataFrame:
    """Add each order's ``total_amount``."""
    return orders.withColumn("total_amount", total_amount())


def customer_dimension(silver: DataFrame) -> DataFrame:
    """Return distinct (ID, name, country) rows. A customer who moved or was renamed has several."""
    return silver.select("customer_id", *CUSTOMER_ATTRIBUTES).distinct()


def product_dimension(silver: DataFrame) -> DataFrame:
    """Return distinct (ID, category) rows. A product that changed category has several."""
    return silver.select("product_id", *PRODUCT_ATTRIBUTES).distinct()


def order_facts(silver: DataFrame) -> DataFrame:
    """Return one fact per order, of any status. Silver is deduplicated, so no shuffle is needed."""
    return with_total_amount(silver).selectExpr(*FACT_FIELDS)


def build_gold(silver: DataFrame) -> Gold:
    """Build all three gold tables from one silver table."""
    return Gold(
        customer_dimension(silver), product_dimension(silver), order_facts(silver)
    )
