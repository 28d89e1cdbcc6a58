"""Parallel reads from and writes to a SQL database over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit
from pyspark.sql.types import DateType, IntegralType

from orderlake.workspace import is_local, materialize

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.orderlake.warehouse."
URL_SETTING = f"{SETTINGS_PREFIX}url"

# SQL type for string columns in tables created by this module.
_TEXT = "VARCHAR(1000)"

_MERGE_KEY = "merge_key"


class MergeRefused(ValueError):
    """Raised when a merge is rolled back because the resulting table would fail validation."""


@dataclass(frozen=True)
class SqlDatabase:
    """A database identified by its JDBC URL. Pass any credentials in ``properties``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "SqlDatabase":
        """Return the database configured by ``spark.orderlake.warehouse.url``.

        Other settings with that prefix, such as ``user`` and ``password``, become JDBC properties.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in properties:
            raise RuntimeError(f"Set {URL_SETTING} to the JDBC URL of the database.")
        return cls(spark, properties.pop("url"), properties)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "SqlDatabase":
        """Create an in-memory Derby database in a local session.

        It opens no port and is discarded when the JVM exits.
        """
        if not is_local(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:orders_{uuid.uuid4().hex};create=true")

    @classmethod
    def named_or_in_process(cls, spark: SparkSession) -> "SqlDatabase":
        """Return the configured database, falling back to an in-memory one in a local session."""
        configured_url = spark.conf.get(URL_SETTING, None)
        return cls.from_session(spark) if configured_url else cls.in_process(spark)

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` exists and is readable by this connection."""
        with self._transaction() as statement, suppress(Py4JJavaError):
            return _count_rows(statement, f"{table} WHERE 1 = 0") == 0
        return False

    def replace_rows(self, df: DataFrame, table: str, max_attempts: int = 3) -> None:
        """Overwrite the contents of ``table`` with ``df``, creating the table if needed.

        An existing table keeps its schema, and columns are matched by name, ignoring case and
        order. Tasks load a staging table in parallel, then one transaction copies its rows to the
        target, so readers see either the old rows or the new ones.
        """
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        self._create(df, table, string_columns)
        columns = self._quoted_columns(table, df.columns)
        with self._staged(df, table, max_attempts) as staging:
            self._execute(
                f"DELETE FROM {table}", self._insert_sql(table, columns, staging)
            )

    def merge_rows(
        self,
        df: DataFrame,
        table: str,
        key: str,
        non_negative: Sequence[str] = (),
        max_attempts: int = 3,
    ) -> int:
        """Upsert new and changed rows into ``table`` on a string ``key`` and return their count.

        Unchanged rows are not sent. Key matching is exact and null-safe. One transaction applies
        the changes and checks in the database that keys are unique and no ``non_negative`` column
        is below zero. If a check fails, it is rolled back and ``MergeRefused`` is raised.
        """
        columns = self._quoted_columns(table, df.columns)
        changed_df = materialize(df.subtract(self.read(table).select(df.columns)))
        # Wrap keys in dots so SQL respects trailing spaces and null differs from every string.
        key_col = coalesce(concat(lit("."), key, lit(".")), lit("null"))
        key_sql = f"COALESCE('.' || CAST({columns[key]} AS {_TEXT}) || '.', 'null')"
        checks = {
            f"repeated {key}": (
                f"(SELECT k FROM (SELECT {key_sql} AS k FROM {table}) keyed"
                " GROUP BY k HAVING COUNT(*) > 1) repeated"
            ),
            **{
                f"negative {name}": f"{table} WHERE {columns[name]} < 0"
                for name in non_negative
            },
        }
        with self._staged(
            changed_df.withColumn(_MERGE_KEY, key_col), table, max_attempts
        ) as staging:
            staged_key = self._quoted_columns(staging, [_MERGE_KEY])[_MERGE_KEY]
            self._execute(f"ALTER TABLE {staging} ADD UNIQUE ({staged_key})")
            insert_sql = self._insert_sql(table, columns, staging)
            with self._transaction() as statement:
                statement.execute(
                    f"DELETE FROM {table} WHERE {key_sql} IN (SELECT {staged_key} FROM {staging})"
                )
                merged_count = statement.executeUpdate(insert_sql)
                for check, violations_sql in checks.items():
                    if count := _count_rows(statement, violations_sql):
                        raise MergeRefused(
                            f"{table} would hold {count} cases of {check}"
                        )
        return merged_count

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table and lowercase its column names.

        The read is range-partitioned across ``max_connections`` connections on the date or integer
        ``partition_column``, which defaults to the first date column, or else the first integer
        column.
        """
        properties = {"fetchsize": "10000", **self.properties}
        df = self.spark.read.jdbc(self.url, table, properties=properties)
        candidate_columns = [
            column.name
            for dtype in (DateType, IntegralType)
            for column in df.schema
            if isinstance(column.dataType, dtype)
        ]
        if partition_column := partition_column or next(iter(candidate_columns), None):
            column = self._quoted_columns(table, [partition_column])[partition_column]
            with self._transaction() as statement:
                result = statement.executeQuery(
                    f"SELECT MIN({column}), MAX({column}) FROM {table}"
                )
                result.next()
                bounds = {
                    "lowerBound": result.getString(1),
                    "upperBound": result.getString(2),
                }
            if bounds["lowerBound"] is not None:
                options = {
                    "partitionColumn": column,
                    "numPartitions": str(self.max_connections),
                }
                properties |= bounds | options
                df = self.spark.read.jdbc(self.url, table, properties=properties)
        return df.toDF(*map(str.lower, df.columns))

    @contextmanager
    def _staged(self, df: DataFrame, table: str, max_attempts: int) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name and drop it on exit.

        A task retried after executor loss may insert duplicates, so the row count is verified and
        the table is reloaded on a mismatch.
        """
        staging = f"{table}_{uuid.uuid4().hex[:8]}"
        expected_count = df.count()
        self._create(df, staging, [_MERGE_KEY] if _MERGE_KEY in df.columns else [])
        try:
            for _ in range(max_attempts):
                self._append(df.repartition(self.max_connections), staging)
                with self._transaction() as statement:
                    if _count_rows(statement, staging) == expected_count:
                        break
                    log.warning(
                        "%s does not hold the %d exported rows", staging, expected_count
                    )
                    statement.execute(f"DELETE FROM {staging}")
            else:
                raise RuntimeError(
                    f"Could not export exactly {expected_count} rows to {table}"
                )
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _create(
        self, df: DataFrame, table: str, varchar_columns: Sequence[str]
    ) -> None:
        """Create ``table`` with the schema of ``df`` if it does not exist.

        ``varchar_columns`` override Spark's default text type, which some databases cannot compare.
        """
        writer = df.limit(0).write
        if varchar_columns:
            column_types = ", ".join(f"`{name}` {_TEXT}" for name in varchar_columns)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "ignore", dict(self.properties))

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(
            self.url, table, "append", {"batchsize": "10000", **self.properties}
        )

    def _quoted_columns(self, table: str, columns: Sequence[str]) -> dict[str, str]:
        """Map each column name to its quoted identifier in ``table``, ignoring case."""
        with self._transaction() as statement:
            quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            db_columns = [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]
        identifiers = {name.lower(): f"{quote}{name}{quote}" for name in db_columns}
        if missing := [name for name in columns if name.lower() not in identifiers]:
            raise ValueError(f"{table} has no column {', '.join(missing)}")
        return {name: identifiers[name.lower()] for name in columns}

    def _insert_sql(self, table: str, columns: dict[str, str], staging: str) -> str:
        select_list = ", ".join(self._quoted_columns(staging, list(columns)).values())
        return f"INSERT INTO {table} ({', '.join(columns.values())}) SELECT {select_list} FROM {staging}"

    def _execute(self, *commands: str) -> None:
        with self._transaction() as statement:
            for command in commands:
                statement.execute(command)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _count_rows(statement: JavaObject, from_clause: str) -> int:
    result = statement.executeQuery(f"SELECT COUNT(*) FROM {from_clause}")
    result.next()
    return result.getLong(1)
