"""Object-store keys for landed batches."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, struct, to_csv

# Key template (prefix, partition, flush time, batch number) and the flush time's format.
_KEY_FORMAT = "%s/p%03d/%s_%04d.csv"
_FLUSH_TIME_FORMAT = "'year_'yyyy'_month_'MM'_day_'dd'_batch_'yyyyMMdd'_'HHmmss"


def batch_key(
    partition_id: str, batch_id: str, flushed_at: str, prefix: str = "orders"
) -> Column:
    """Build a batch's object key from its partition, batch number and flush time columns.

    Numbers are zero-padded and never truncated. The time is formatted with ``to_csv`` because
    ``date_format`` would first convert it to the session time zone, shifting times in DST gaps.
    """
    flush_time = to_csv(struct(flushed_at), {"timestampNTZFormat": _FLUSH_TIME_FORMAT})
    return format_string(_KEY_FORMAT, lit(prefix), partition_id, flush_time, batch_id)
