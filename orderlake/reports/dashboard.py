"""Dashboard metrics: KPIs, order shares and precomputed aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    weekday,
    when,
    zeroifnull,
)

from orderlake.functions.dates import start_of_month, weekday_name
from orderlake.functions.measures import (
    rollup_measures,
    additive_measures,
    headline_measures,
    ratio,
    total_orders,
)
from orderlake.operators.evaluation import estimate_num_partitions
from orderlake.plans.gold import with_total_amount
from orderlake.plans.star import latest_value

MEASURES = ("total_revenue", "total_quantity", "total_orders", "total_products")


def kpis(facts: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate revenue, units, orders and distinct products, overall or per group."""
    return facts.groupBy(*by).agg(*headline_measures())


def order_shares(facts: DataFrame, by: str) -> DataFrame:
    """Return the order count and share of all orders per value of ``by``, highest first."""
    counts = facts.groupBy(by).agg(total_orders().alias("total_orders"))
    grand_total = counts.agg(F.sum("total_orders")).scalar()
    return counts.withColumn("share", ratio("total_orders", grand_total)).orderBy(
        desc("total_orders"), asc_nulls_last(by)
    )


def category_kpis(silver: DataFrame) -> DataFrame:
    """Compute KPIs per current product category.

    A single aggregation yields each product's totals and current category, avoiding a join.
    """
    current_category = when(isnotnull("product_id"), latest_value("product_category"))
    return (
        with_total_amount(silver)
        .groupBy("product_id")
        .agg(current_category.alias("product_category"), *additive_measures())
        .groupBy("product_category")
        .agg(*rollup_measures(), count("product_id").alias("total_products"))
    )


def build_visual_metrics(silver: DataFrame, num_top_categories: int = 3) -> DataFrame:
    """Compute KPIs for each ``visual`` and ``label`` from a single snapshot of ``silver``.

    All visuals share two aggregations: one by product and one by the labels on each fact row.
    """
    labels = {
        "payment_method": col("payment_method"),
        "order_status": col("order_status"),
        "day_of_week": weekday_name(weekday("order_date")),
        "customer": col("customer_id"),
    }
    visual_labels = array(
        *(
            struct(lit(v).alias("visual"), label.alias("label"))
            for v, label in labels.items()
        )
    )
    facts = with_total_amount(silver).select("*", inline(visual_labels))
    categories = category_kpis(silver)
    overall_kpis = categories.agg(
        lit("kpi").alias("visual"),
        lit(None).alias("label"),
        *rollup_measures(),
        zeroifnull(F.sum("total_products")).alias("total_products"),
    )
    top_category_kpis = (
        categories.orderBy(
            desc_nulls_last("total_revenue"), asc_nulls_last("product_category")
        )
        .limit(num_top_categories)
        .selectExpr("'top_category' AS visual", "product_category AS label", *MEASURES)
    )
    return (
        kpis(facts, ["visual", "label"])
        .unionByName(overall_kpis)
        .unionByName(top_category_kpis)
    )


def build_kpi_cube(star: DataFrame) -> DataFrame:
    """Build a KPI cube over month, country, category and payment method.

    ``level`` is a grouping bitmask: those columns add 8, 4, 2 and 1 respectively when rolled up.
    Facts are pre-aggregated by product and cube dimensions before expanding into grouping sets.
    Each product has one category, so distinct product counts are additive across categories and
    only eight grouping sets need product grain. The aggregates are first repartitioned by product
    into small partitions, so the expanded rows are aggregated locally without a shuffle.
    """
    cube_cols = ("order_month", "country", "product_category", "payment_method")
    product_cols = ("product_id", "product_category")
    weights = {"order_month": 8, "country": 4, "payment_method": 1}
    base_aggregates = (
        star.withColumn("order_month", start_of_month("order_date"))
        .groupBy(*product_cols, *weights)
        .agg(*additive_measures())
        .repartition(estimate_num_partitions(star), *product_cols)
    )
    category_aggregates = (
        _expand_grouping_sets(base_aggregates.withColumn("level", lit(0)), weights)
        .groupBy("level", *product_cols, *weights)
        .agg(*rollup_measures())
        .groupBy("level", *cube_cols)
        .agg(*rollup_measures(), count("product_id").alias("total_products"))
    )
    return (
        _expand_grouping_sets(category_aggregates, {"product_category": 2})
        .groupBy("level", *cube_cols)
        .agg(*rollup_measures(), F.sum("total_products").alias("total_products"))
    )


def _expand_grouping_sets(df: DataFrame, weights: dict[str, int]) -> DataFrame:
    """Explode each row into all grouping sets of the weighted columns, nulling those rolled up."""
    for column, weight in weights.items():
        df = (
            df.selectExpr("*", f"explode(array(0, {weight})) AS _weight")
            .withColumn("level", expr("level + _weight"))
            .withColumn(column, expr(f"IF(_weight = 0, {column}, NULL)"))
            .drop("_weight")
        )
    return df
