"""Recovery for a producer whose cursors are out of sync with the data delivered downstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, sha2, unhex

from orderlake.functions.cleaning import has_text
from orderlake.functions.json_messages import decodable_orders, encode_order
from orderlake.ingest.producer import RunLog, to_messages, publish_new_rows
from orderlake.operators.joins import lookup_join
from orderlake.sources.topic import Topic
from orderlake.workspace import materialize


def recover_offsets(source: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Derive each source's ``next_offset`` by counting its distinct transactions in the raw table.

    The offset is exact if each row is one transaction and rows were delivered in order. Duplicate
    transactions make it an underestimate, which only causes rows to be resent.
    """
    loaded_transactions = (
        raw_orders.filter(has_text("transaction")).select("transaction").distinct()
    )
    return (
        source.select("source_id", "transaction")
        .distinct()
        .join(
            loaded_transactions.withColumn("loaded", lit(True)), "transaction", "left"
        )
        .groupBy("source_id")
        .agg(count("loaded").alias("next_offset"))
    )


def resume_from_raw(
    source: DataFrame, raw_orders: DataFrame, topic: Topic, run_log: RunLog
) -> DataFrame:
    """Reset every cursor to its offset from ``recover_offsets`` and publish the remaining rows.

    Returns, per source, the cursor before and after the reset (``old_offset``, ``set_offset``),
    ``rows_sent``, the ``rows_resent`` among them, the unsent ``rows_skipped`` and ``next_offset``.
    """
    old_offsets = run_log.cursors().withColumnRenamed("cursor", "old_offset")
    cursor_updates = (
        run_log.set_cursors(recover_offsets(source, raw_orders))
        .selectExpr("source_id", "next_offset AS set_offset")
        .join(old_offsets, "source_id", "left")
        .fillna(0)
    )
    run_stats = publish_new_rows(source, topic, run_log).select(
        "source_id", "rows_sent", "next_offset"
    )
    return (
        lookup_join(
            source.select("source_id", "row_no"),
            cursor_updates,
            ["source_id"],
            ["row_no"],
        )
        .groupBy(cursor_updates.columns)
        .agg(
            expr(
                "count_if(set_offset <= row_no AND row_no < old_offset) AS rows_resent"
            ),
            expr(
                "count_if(old_offset <= row_no AND row_no < set_offset) AS rows_skipped"
            ),
        )
        .join(run_stats, "source_id", "left")
        .selectExpr(
            "source_id",
            "old_offset",
            "set_offset",
            "coalesce(rows_sent, 0) AS rows_sent",
            "rows_resent",
            "rows_skipped",
            "coalesce(next_offset, set_offset) AS next_offset",
        )
    )


def resend_lost_rows(
    source: DataFrame, topic: Topic, run_log: RunLog, archived: DataFrame | None = None
) -> DataFrame:
    """Republish rows before each cursor that have no matching message; return the new messages.

    Rows are matched by value against ``topic`` and the ``archived`` messages it no longer retains.
    Null and empty values compare equal. Cursors are unchanged, and a rerun sees the messages sent
    by this run. Only SHA-256 digests and row keys are shuffled to find the missing rows.
    """
    messages = topic.read() if archived is None else topic.read().unionByName(archived)
    digest = unhex(sha2(encode_order(), 256)).alias("digest")
    delivered_digests = decodable_orders(messages).select(digest).distinct()
    key_cols = ["source_id", "row_no"]
    source_digests = source.select(*key_cols, digest)
    expected = lookup_join(
        source_digests, run_log.cursors(), ["source_id"], ["row_no"]
    ).filter("row_no < cursor")
    missing_keys = lookup_join(
        expected, delivered_digests, ["digest"], key_cols, "left_anti"
    ).select(key_cols)
    resent = materialize(
        to_messages(source.join(materialize(missing_keys), key_cols, "left_semi"))
    )
    topic.publish(resent)
    return resent
