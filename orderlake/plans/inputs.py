"""Load the modelled layers of a shop dataset as of the end of its business year.

``through`` names the last order field that the caller needs; see ``build_silver``.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import with_total_amount
from orderlake.plans.silver import build_silver, clean_orders
from orderlake.plans.star import build_star
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.dataset import YEAR_END, read_table
from orderlake.sources.tables import Table
from orderlake.workspace import materialize, scratch_dir

_LAST_FIELD = ORDER_FIELDS[-1]


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid versions of each order."""
    return clean_orders(read_table(spark, data_dir, "raw_orders"), YEAR_END)


def load_silver(
    spark: SparkSession, data_dir: str, through: str = _LAST_FIELD
) -> DataFrame:
    """Load silver lazily, for callers that read it once."""
    return build_silver(read_table(spark, data_dir, "raw_orders"), YEAR_END, through)


def load_stored_silver(
    spark: SparkSession, data_dir: str, through: str = _LAST_FIELD
) -> DataFrame:
    """Load and materialize silver, for callers that read it multiple times."""
    return materialize(load_silver(spark, data_dir, through))


def load_facts(
    spark: SparkSession, data_dir: str, through: str = _LAST_FIELD
) -> DataFrame:
    """Load silver with each order's total amount, giving a superset of the fact table's columns."""
    return with_total_amount(load_silver(spark, data_dir, through))


def load_star(
    spark: SparkSession, data_dir: str, through: str = _LAST_FIELD
) -> DataFrame:
    """Load facts enriched with the current customer and product attributes."""
    return build_star(load_stored_silver(spark, data_dir, through))


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a scratch directory and read it back."""
    table = Table(df.sparkSession, scratch_dir(df.sparkSession, name))
    table.replace(df)
    return table.read()
