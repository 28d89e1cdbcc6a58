"""Audits of dropped rows, corrected values and arbitrary tie-breaks in cleaning and modelling."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    rank,
    translate,
    trim,
    when,
    xxhash64,
)

from orderlake.functions.cleaning import is_one_of
from orderlake.functions.measures import revenue, revenue_or_zero, total_amount
from orderlake.operators.evaluation import estimate_num_partitions
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import lower_medians
from orderlake.plans.gold import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    with_total_amount,
)
from orderlake.plans.silver import dated_by, with_customer
from orderlake.schema import COUNTRIES, REVENUE_TYPE

# Salt bucket count: caps how many tasks one (transaction, date, status) group is split across.
_NUM_BUCKETS = 1024


def cleaning_by_load_day(raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Count dropped (by reason), repaired and late rows, plus new transactions, per load date.

    Row counts shuffle only partial aggregates. New transactions come from a second, narrow scan.
    """
    orders = raw_orders.withColumn("load_date", col("loaded_at").cast("date"))
    has_customer = isnotnull("customer_id")
    is_valid = has_customer & (col("order_date") <= as_of)
    metrics = {
        "no_customer": ~has_customer,
        "no_date": has_customer & isnull("order_date"),
        "future_dated": has_customer & (col("order_date") > as_of),
        "cleaned_rows": is_valid,
        "unknown_countries": is_valid & ~is_one_of("country", COUNTRIES),
        "repaired_quantities": is_valid & F.expr("nvl(quantity, 0) <= 0"),
        "late_rows": is_valid & F.expr("order_date < load_date"),
    }
    row_counts = orders.groupBy("load_date").agg(
        count("*").alias("raw_rows"),
        *(count_if(c).alias(name) for name, c in metrics.items()),
    )
    new_transaction_counts = (
        orders.filter(is_valid)
        .groupBy("transaction")
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("new_transactions"))
    )
    return row_counts.join(new_transaction_counts, "load_date", "left").fillna(0)


def unknown_countries(raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Summarize the raw country values that cleaning maps to 'unknown', with likely matches."""
    normalized = translate(trim("raw_country"), ascii_uppercase, ascii_lowercase)
    likely_country = coalesce(*(when(normalized == c.lower(), c) for c in COUNTRIES))
    return (
        dated_by(with_customer(raw_orders), as_of)
        .filter(~is_one_of("country", COUNTRIES))
        .groupBy(col("country").alias("raw_country"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            F.min("order_date").alias("first_seen"),
            F.max("order_date").alias("last_seen"),
        )
        .withColumn("likely_country", likely_country)
    )


def key_conflicts(silver: DataFrame) -> DataFrame:
    """Find ids with multiple dimension rows and the revenue overcounted by join fan-out."""
    orders = with_total_amount(silver)

    def find_conflicts(dimension: str, attributes: tuple[str, ...]) -> DataFrame:
        key = f"{dimension}_id"
        overcounted_revenue = revenue_or_zero("amount") * (count("*") - 1)
        return (
            orders.filter(isnotnull(key))
            .groupBy(key, *attributes)
            .agg(count("*").alias("facts"), revenue().alias("amount"))
            .groupBy(lit(dimension).alias("dimension"), col(key).alias("member_id"))
            .agg(
                count("*").alias("variants"),
                F.sum("facts").alias("fact_rows"),
                overcounted_revenue.cast(REVENUE_TYPE).alias("overcounted_revenue"),
            )
            .filter("variants > 1")
        )

    customer_conflicts = find_conflicts("customer", CUSTOMER_ATTRIBUTES)
    return customer_conflicts.union(find_conflicts("product", PRODUCT_ATTRIBUTES))


def tied_versions(cleaned: DataFrame) -> DataFrame:
    """Find transactions with conflicting versions on their latest date and summarize the conflict.

    Nearly all rows are distinct, so they are split into small partitions before aggregation
    buffers them. Exact duplicates hash to the same salt bucket and are deduplicated there. Rows
    are shuffled by transaction only after being aggregated to one row per date, status and bucket.
    """
    num_partitions = estimate_num_partitions(cleaned)
    group_keys = ["transaction", "order_date", "order_status", "_lane"]
    bucket_stats = (
        cleaned.filter("transaction IS NOT NULL AND order_date IS NOT NULL")
        .withColumn("_lane", pmod(xxhash64(*cleaned.columns), lit(_NUM_BUCKETS)))
        .repartition(num_partitions, *group_keys)
        .distinct()
        .groupBy(group_keys)
        .agg(
            count("*").alias("versions"),
            F.min(total_amount()).alias("min_amount"),
            F.max(total_amount()).alias("max_amount"),
        )
        .repartition(num_partitions, "transaction")
        .withColumn("_hash", xxhash64("transaction"))
    )
    # Put the hash first so the sort compares integers rather than ids with a common prefix.
    window = Window.partitionBy("_hash", "transaction").orderBy(desc("order_date"))
    window_exprs = {"_place": rank(), "_versions_since": F.sum("versions")}
    return (
        bucket_stats.withColumns(
            {name: expr.over(window) for name, expr in window_exprs.items()}
        )
        .filter("_place = 1 AND _versions_since > 1")
        .groupBy("transaction", "order_date")
        .agg(
            F.sum("versions").alias("versions"),
            count_distinct("order_status").alias("statuses"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def price_outliers(silver: DataFrame, factor: int = 10) -> DataFrame:
    """Find orders priced at least ``factor`` times their product's median price.

    Cleaning does not modify prices, so a misplaced decimal point directly affects revenue. Uses
    the exact lower median of the positive prices. Pass a materialized table.
    """
    priced_orders = silver.filter("product_id IS NOT NULL AND price > 0")
    medians = lower_medians(priced_orders, "product_id", "price").toDF(
        "product_id", "usual_price", "orders"
    )
    return (
        lookup_join(
            priced_orders, medians, ["product_id"], ["transaction"], key_rows="orders"
        )
        .filter(col("price") >= factor * col("usual_price"))
        .selectExpr(
            "transaction",
            "order_date",
            "product_id",
            "price",
            "usual_price",
            "CAST(quantity * (price - usual_price) AS decimal(21,2)) AS excess_amount",
        )
    )
