"""Ingest the topic directly into the typed raw table, and deduplicate redelivered records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sha2, struct, to_json, unhex, when

from orderlake.functions.json_messages import (
    decodable_orders,
    decode_orders,
    is_decoded,
)
from orderlake.functions.validation import cast_and_validate_records
from orderlake.schema import ORDER_FIELDS, POSITION_FIELDS
from orderlake.sources.raw_table import RawTable
from orderlake.sources.topic import Topic
from orderlake.streaming import runner

_NUM_BUCKETS = 1024


class MessageRawTable(RawTable):
    """A raw table for topic messages.

    Rows retain their partition and offset, and rejected rows also retain their raw payload.
    """

    def __init__(self, spark: SparkSession, path: str):
        metadata_ddl = "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz"
        super().__init__(spark, path, metadata_ddl, original="payload binary")

    def ingest(self, messages: DataFrame, batch_label: str) -> None:
        """Decode, cast and append one batch, unless ``batch_label`` was already committed."""
        self.append(validate_messages(messages), batch_label)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and cast messages, with any decode error or first bad field as ``reject_reason``."""
    decode_error = when(~is_decoded(), col("decode_state"))
    return cast_and_validate_records(decode_orders(messages), decode_error).drop(
        "decode_state"
    )


def accepted_orders(messages: DataFrame) -> DataFrame:
    """Return the messages that pass validation, cast to the raw table's schema."""
    return (
        validate_messages(messages)
        .filter("reject_reason IS NULL")
        .drop("reject_reason", "payload")
    )


def ingest_topic(
    topic: Topic, raw_table: MessageRawTable, checkpoint: str, every: str | None = None
) -> None:
    """Append each message to the raw table or to its quarantine, exactly once."""
    runner.run(topic.subscribe(), checkpoint, raw_table.ingest, every=every)


def drop_redeliveries(
    topic: Topic, path: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Append the first occurrence of each order record to ``path`` and return all stored records.

    Duplicates can arrive arbitrarily late, so there is no watermark. State is kept on disk and
    holds a SHA-256 digest of each record's values. Records are first deduplicated within salt
    buckets (the ``lane`` column) to limit skew: a heavily redelivered record reaches its final
    deduplication task at most once per bucket.
    """
    digest = unhex(sha2(to_json(struct(*ORDER_FIELDS)), 256))
    new_records = (
        decodable_orders(topic.subscribe())
        .withColumns(
            {
                "digest": digest,
                "lane": pmod(F.hash(*POSITION_FIELDS), lit(_NUM_BUCKETS)),
            }
        )
        .dropDuplicates(["digest", "lane"])
        .dropDuplicates(["digest"])
        .selectExpr(*ORDER_FIELDS, *POSITION_FIELDS)
    )
    return runner.append_to_files(new_records, path, checkpoint, every)
