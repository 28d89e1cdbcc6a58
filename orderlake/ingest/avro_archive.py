"""Avro archive of order messages that supports schema evolution without rewriting existing files.

Each message is written with the oldest schema version that covers all of its keys, and every file
embeds its writer schema. Readers specify a reader schema version; Avro schema resolution fills in
defaults for fields missing from a file and ignores fields that are not in the reader schema.
"""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    from_json,
    map_entries,
    map_from_entries,
    reverse,
    size,
    to_json,
    when,
)

from orderlake.functions.json_messages import decodable_orders
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.commits import APPEND, CommitLog
from orderlake.workspace import materialize, run_together

# Spark's core includes the Avro file format, but only its add-on package registers the short name.
_AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def _nullable_field(name: str, avro_type: object = "string") -> dict:
    return {"name": name, "type": ["null", avro_type], "default": None}


# Fields added in each schema version. A field added after version 1 must have a default.
_ADDED_FIELDS = {
    1: [
        {"name": "partition_id", "type": "long"},
        {"name": "msg_offset", "type": "long"},
        {
            "name": "sent_at",
            "type": {"type": "long", "logicalType": "local-timestamp-micros"},
        },
        {"name": "schema_version", "type": "int"},
        *(_nullable_field(name) for name in ORDER_FIELDS),
    ],
    2: [_nullable_field("coupon_code")],
    3: [_nullable_field("other_keys")],
}
LATEST_VERSION = max(_ADDED_FIELDS)


def avro_schema(version: int) -> dict:
    """Return the Avro record schema for ``version``."""
    fields = [field for v in range(1, version + 1) for field in _ADDED_FIELDS[v]]
    return {
        "type": "record",
        "name": "OrderMessage",
        "namespace": "orderlake",
        "fields": fields,
    }


class AvroArchive(CommitLog):
    """Archive of decodable order messages, stored as Avro files.

    Version 1 has the order fields. Version 2 adds ``coupon_code``. Version 3 adds ``other_keys``, a
    JSON object of all remaining keys with their values as strings, so that no key is lost.
    """

    def append(self, messages: DataFrame, label: str | None = None) -> None:
        """Append a batch of JSON messages as Avro, unless ``label`` is already committed."""
        if self.find(label):
            return
        records = materialize(_with_schema_version(messages))
        with self.transaction(APPEND, label) as folder:
            writes = (
                partial(_write_version, records, folder, version)
                for version in _ADDED_FIELDS
            )
            run_together(self.spark, *writes)

    def read(self, version: int = LATEST_VERSION) -> DataFrame:
        """Read all archived messages, using schema ``version`` as the reader schema."""
        folders = [commit.folder for commit in self.require_live_commits()]
        schema = json.dumps(avro_schema(version))
        return self.spark.read.load(
            folders, _AVRO, avroSchema=schema, recursiveFileLookup=True
        )


def _with_schema_version(messages: DataFrame) -> DataFrame:
    other_entries = expr("filter(extras, entry -> entry.key != 'coupon_code')")
    version = when(size(other_entries) > 0, 3).when(size("extras") > 0, 2).otherwise(1)
    entries = map_entries(
        from_json(col("payload").cast("string"), "map<string,string>")
    )
    return (
        decodable_orders(messages)
        .withColumn("entries", entries)
        .withColumn("extras", _extra_entries(col("entries")))
        .withColumns(
            {
                "schema_version": version,
                "coupon_code": expr("map_from_entries(extras)['coupon_code']"),
                "other_keys": when(
                    size(other_entries) > 0, to_json(map_from_entries(other_entries))
                ),
            }
        )
        .drop("payload", "entries", "extras")
    )


def _extra_entries(entries: Column) -> Column:
    """Return the entries that are not order fields, keeping the last entry for duplicate keys."""

    def should_keep(entry: Column, index: Column) -> Column:
        position_from_end = array_position(reverse(entries["key"]), entry["key"])
        return ~entry["key"].isin(*ORDER_FIELDS) & (
            index + position_from_end == size(entries)
        )

    return F.filter(entries, should_keep)


def _write_version(records: DataFrame, folder: str, version: int) -> None:
    schema = avro_schema(version)
    rows = records.filter(col("schema_version") == version)
    rows.select([field["name"] for field in schema["fields"]]).write.save(
        f"{folder}/v{version}", _AVRO, avroSchema=json.dumps(schema)
    )
