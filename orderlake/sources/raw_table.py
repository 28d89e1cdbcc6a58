"""The typed raw table and its quarantine for rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from orderlake.schema import ORDER_DDL
from orderlake.sources.commits import APPEND, Commit, CommitLog
from orderlake.sources.tables import create_empty_df


class RawTable(CommitLog):
    """Accepted and rejected records, appended in a single pass and committed atomically.

    Each record is in exactly one of the two sets, even if a job is interrupted. ``origin`` is the
    DDL of the lineage columns. ``original`` is the DDL of the column that holds the unparsed
    record, which is retained only for rejected records.

    Accepted records are permanent. The quarantine is read from live commits only, so a ``REPLACE``
    commit supersedes all previously quarantined records.
    """

    def __init__(self, spark: SparkSession, path: str, origin: str, original: str):
        super().__init__(spark, path)
        self.origin = origin
        self.original = original
        self._original_name = original.split()[0]

    def append(self, validated_df: DataFrame, label: str | None = None) -> None:
        """Append rows from ``cast_and_validate_records``, unless ``label`` is already committed."""
        if not self.find(label):
            with self.transaction(APPEND, label) as folder:
                self.write_records(validated_df, folder)

    def write_records(self, validated_df: DataFrame, folder: str) -> None:
        """Write rows from ``cast_and_validate_records`` to the folder of an open transaction."""
        is_rejected = isnotnull("reject_reason")
        raw_record = when(is_rejected, col(self._original_name))
        df = validated_df.withColumns(
            {self._original_name: raw_record, "rejected": is_rejected}
        )
        df.write.partitionBy("rejected").parquet(f"{folder}/records")
        for partition_value in ("false", "true"):
            self.files.make_folder(f"{folder}/records/rejected={partition_value}")

    def orders(self, label: str | None = None) -> DataFrame:
        """Return all accepted records, or only those committed under ``label``."""
        commits = (
            self.commits() if label is None else list(filter(None, [self.find(label)]))
        )
        return self.read_part(
            "records/rejected=false", f"{self.origin}, {ORDER_DDL}", commits
        )

    def quarantine(self) -> DataFrame:
        """Return rejected records with their lineage, reject reason and unparsed content."""
        schema = f"{self.origin}, reject_reason string, {self.original}"
        return self.read_part("records/rejected=true", schema, self.live_commits())

    def outcomes(self) -> DataFrame:
        """Return each record's lineage and ``reject_reason``, plus its typed fields if accepted."""
        rejected_df = self.quarantine().drop(self._original_name)
        return rejected_df.unionByName(self.orders(), allowMissingColumns=True)

    def read_part(self, subpath: str, schema: str, commits: list[Commit]) -> DataFrame:
        """Read the Parquet files under ``subpath`` in each of the ``commits``."""
        folders = [f"{commit.folder}/{subpath}" for commit in commits]
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)
