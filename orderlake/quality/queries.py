"""Data quality checks and audits that run on a shop dataset."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import build_gold, customer_dimension
from orderlake.plans.inputs import load_cleaned, load_silver, load_stored_silver
from orderlake.plans.lakehouse import Lakehouse
from orderlake.quality import cleaning_audits, delivery_audits, gate
from orderlake.quality.column_rules import evaluate_rules
from orderlake.quality.schema_drift import schema_drift
from orderlake.sources.dataset import YEAR_END, read_for_parsing, read_table
from orderlake.workspace import scratch_dir


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables and return the quality gate report without raising on failed checks."""
    lakehouse = Lakehouse(spark, scratch_dir(spark, "lakehouse"))
    lakehouse.refresh(_read_raw_orders(spark, data_dir), ["silver", "gold"], YEAR_END)
    return gate.gate_report(lakehouse.gold())


def dq_duplicate_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated transaction ids in the fact table."""
    return gate.count_duplicate_transactions(
        build_gold(load_silver(spark, data_dir)).fct_order
    )


def dq_invalid_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer dimension rows with an unsupported country."""
    customers = customer_dimension(load_silver(spark, data_dir, through="country"))
    return gate.count_invalid_countries(customers)


def dq_negative_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with a negative quantity."""
    return gate.count_negative_quantities(
        load_silver(spark, data_dir, through="quantity")
    )


def dq_raw_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gate checks on the raw and staged orders, before cleaning masks any defects."""

    def check_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return gate.run_checks(df, df).selectExpr(
            f"'{table_name}' AS table_name", "check_name", "bad_count", "passed"
        )

    return check_table("raw_orders").union(check_table("staged_orders"))


def dq_duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten duplicated raw transactions with their row counts."""
    return gate.duplicate_sample(_read_raw_orders(spark, data_dir))


def dq_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the dataset's configured column rules on the raw and silver layers."""
    layers = {
        "raw": _read_raw_orders(spark, data_dir),
        "silver": load_silver(spark, data_dir),
    }
    return evaluate_rules(read_table(spark, data_dir, "quality_rules"), layers)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, repaired and late rows, plus new transactions, per load date."""
    return cleaning_audits.cleaning_by_load_day(
        _read_raw_orders(spark, data_dir), YEAR_END
    )


def unknown_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw country values that map to 'unknown' and therefore fail the gate."""
    return cleaning_audits.unknown_countries(
        _read_raw_orders(spark, data_dir), YEAR_END
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids that violate the many-to-one fact-dimension relationship."""
    return cleaning_audits.key_conflicts(load_silver(spark, data_dir, through="price"))


def tied_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose silver version is determined only by the tie-breakers."""
    return cleaning_audits.tied_versions(load_cleaned(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced at least ten times their product's median, with the excess revenue."""
    return cleaning_audits.price_outliers(
        load_stored_silver(spark, data_dir, through="price")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unexpected and incorrectly typed message fields per day."""
    return schema_drift(read_for_parsing(spark, data_dir, "order_messages"))


def reconcile_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover a lost extract cursor from the raw table."""
    return delivery_audits.recover_cursor(_read_raw_orders(spark, data_dir))


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source row ranges that producer runs skipped or sent more than once."""
    return delivery_audits.find_gaps_and_overlaps(
        read_table(spark, data_dir, "extract_runs")
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with pending, lost or duplicate deliveries."""
    return delivery_audits.reconcile_delivery(
        read_table(spark, data_dir, "order_source"),
        read_for_parsing(spark, data_dir, "order_messages"),
        read_for_parsing(spark, data_dir, "landed_files"),
    )


def landing_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and size of each landed file, with daily totals."""
    return delivery_audits.landed_file_metrics(
        read_table(spark, data_dir, "landed_files")
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that were never listed, failed to load, were reloaded or are missing."""
    files = read_table(spark, data_dir, "landed_files")
    return delivery_audits.audit_manifest(
        files, read_table(spark, data_dir, "load_manifest")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending messages per consumer group and topic partition."""
    messages = read_table(spark, data_dir, "order_messages")
    return delivery_audits.group_lag(
        messages, read_table(spark, data_dir, "consumer_commits")
    )


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")
