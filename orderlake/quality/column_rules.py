"""Configurable not-null, unique and accepted-values rules, each with a tolerance."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from orderlake.schema import ORDER_FIELDS
from orderlake.sources.tables import create_empty_df

_RULE_KINDS = ("not_null", "unique", "accepted_values")
_COUNTS_DDL = "rule_name string, checked_rows bigint, bad_count bigint"


def evaluate_rules(rules: DataFrame, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rule's checked row count, violation count and whether it is within tolerance.

    ``rules`` is fixed-size configuration that is collected and compiled to expressions, so each
    layer is scanned once for all row-level rules and once for all uniqueness rules. A rule with
    an unknown layer, kind or column has null counts and fails.
    """
    valid_rules = [
        rule
        for rule in rules.collect()
        if rule.rule_kind in _RULE_KINDS and rule.column_name in ORDER_FIELDS
    ]
    counts = [create_empty_df(rules.sparkSession, _COUNTS_DDL)]
    for layer, df in layers.items():
        if layer_rules := [rule for rule in valid_rules if rule.layer == layer]:
            counts.append(_count_row_violations(df, layer_rules))
        if uniqueness_rules := [
            rule for rule in layer_rules if rule.rule_kind == "unique"
        ]:
            counts.append(_count_unique_violations(df, uniqueness_rules))
    totals = (
        reduce(DataFrame.union, counts)
        .groupBy("rule_name")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("bad_count").alias("bad_count"),
        )
    )
    within_tolerance = "1000 * bad_count <= nvl(max_bad_per_mille, 0) * CAST(checked_rows AS decimal(20))"
    return rules.join(totals, "rule_name", "left").selectExpr(
        "rule_name",
        "checked_rows",
        "bad_count",
        f"nvl({within_tolerance}, false) AS passed",
    )


def _breaks(rule: Row) -> Column:
    """Build a rule's row-level violation predicate, which is always false for uniqueness rules."""
    column = col(rule.column_name)
    if rule.rule_kind == "not_null":
        return column.isNull()
    if rule.rule_kind == "unique":
        return lit(False)
    accepted_values = [
        value for value in rule.accepted_values or [] if value is not None
    ]
    return column.isNotNull() & ~column.cast("string").isin(accepted_values)


def _count_row_violations(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    results = [
        struct(lit(r.rule_name), count("*"), count_if(_breaks(r))) for r in rules
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _count_unique_violations(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Return one violation per rule and duplicated non-null value."""
    rule_values = [
        struct(
            lit(rule.rule_name).alias("rule"),
            col(rule.column_name).cast("string").alias("value"),
        )
        for rule in rules
    ]
    return (
        df.select(inline(array(*rule_values)))
        .filter("value IS NOT NULL")
        .groupBy("rule", "value")
        .count()
        .filter("count > 1")
        .selectExpr("rule", "0 AS checked_rows", "1 AS bad_count")
    )
