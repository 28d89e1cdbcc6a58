"""Rule-based repair of quarantined records, for example to fix decimal commas.

The rules for a ``column_name`` are applied in ``rule_id`` order. Each replaces the literal
``old_text`` with ``new_text``, and ``rule_kind`` sets the match mode: 'whole', 'prefix', 'suffix'
or 'anywhere'. A 'day_first' rule converts dd/MM/yyyy to yyyy-MM-dd instead. Other kinds are no-ops.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    struct,
    when,
)

from orderlake.functions.csv_text import parse_csv_values
from orderlake.functions.validation import is_invalid_field, cast_and_validate_records
from orderlake.ingest.loader import WRONG_FIELD_COUNT, FileRawTable
from orderlake.operators.evaluation import with_column_once
from orderlake.schema import ORDER_DDL, ORDER_FIELDS
from orderlake.sources.commits import REPLACE

_DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def reprocess_quarantine(raw_table: FileRawTable, rules: DataFrame) -> DataFrame:
    """Load the quarantined records that ``rules`` can repair and leave the rest unchanged.

    A single commit adds the repaired rows and replaces the quarantine, so no record is lost or
    duplicated. Returns each record's origin and ``first_reason``, with either its typed fields or
    its remaining ``reject_reason``.
    """
    label = uuid.uuid4().hex
    with raw_table.transaction(REPLACE, label) as folder:
        rejected = raw_table.quarantine().withColumnRenamed(
            "reject_reason", "first_reason"
        )
        raw_table.write_load(rejected.limit(0), repair_records(rejected, rules), folder)
    schema = (
        f"{raw_table.origin}, first_reason string, reject_reason string, {ORDER_DDL}"
    )
    paths = (f"records/rejected={outcome}" for outcome in ("false", "true"))
    repaired, unrepaired = (
        raw_table.read_part(path, schema, [raw_table.find(label)]) for path in paths
    )
    return repaired.union(unrepaired)


def repair_records(rejected: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply column rules to the invalid fields of each CSV ``record``, then cast and revalidate."""
    # Safe to collect: the rules are configuration and do not grow with the data.
    sorted_rules = sorted(rules.collect(), key=lambda rule: rule.rule_id)
    parsed = with_column_once(
        rejected, "values", parse_csv_values(col("record"))
    ).select(
        *rejected.columns,
        *(get("values", index).alias(name) for index, name in enumerate(ORDER_FIELDS)),
    )
    repair_exprs = {
        name: when(
            is_invalid_field(name), _apply_rules(col(name), column_rules)
        ).otherwise(col(name))
        for name in ORDER_FIELDS
        if (column_rules := [rule for rule in sorted_rules if rule.column_name == name])
    }
    field_count_error = when(
        col("first_reason") == WRONG_FIELD_COUNT, WRONG_FIELD_COUNT
    )
    return cast_and_validate_records(
        parsed.withColumns(repair_exprs), field_count_error
    )


def _apply_rules(value: Column, rules: Sequence[Row]) -> Column:
    """Apply the rules with an array fold; nesting them would double the expression size per rule."""
    rule_structs = (
        struct(
            lit(rule.rule_kind).alias("kind"),
            lit(rule.old_text or "").alias("old"),
            lit(rule.new_text or "").alias("new"),
        )
        for rule in rules
    )
    return aggregate(array(*rule_structs), value, _apply_rule)


def _apply_rule(value: Column, rule: Column) -> Column:
    kind = rule["kind"]
    old = rule["old"]
    new = rule["new"]
    remaining_len = length(value) - length(old)
    return (
        when(kind == "day_first", regexp_replace(value, _DAY_FIRST_PATTERN, "$3-$2-$1"))
        .when(old == "", value)
        .when((kind == "whole") & (value == old), new)
        .when(
            (kind == "prefix") & value.startswith(old),
            concat(new, right(value, remaining_len)),
        )
        .when(
            (kind == "suffix") & value.endswith(old),
            concat(left(value, remaining_len), new),
        )
        .when(kind == "anywhere", replace(value, old, new))
        .otherwise(value)
    )
