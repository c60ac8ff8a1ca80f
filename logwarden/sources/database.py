"""Read and write relational database tables over JDBC."""

import logging
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logwarden.sources.folders import is_local_mode
from logwarden.sources.warehouse import RowCountError

logger = logging.getLogger(__name__)

SETTING_PREFIX = "spark.logwarden.jdbc"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL with credentials and any additional Spark JDBC options."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_in_memory: bool = False
    ) -> "Database":
        """The database named by ``spark.logwarden.jdbc.url``, ``.user`` and ``.password``.

        With ``or_in_memory``, a local session that names none gets a Derby database. That one
        exists only inside its own process, so executors in other processes cannot use it.
        """
        url, user, password = (
            spark.conf.get(f"{SETTING_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        )
        if url is not None:
            return cls(url, user, password)
        if or_in_memory and is_local_mode(spark):
            return cls(f"jdbc:derby:memory:logwarden{uuid.uuid4().hex};create=true")
        raise ValueError(
            f"set {SETTING_PREFIX}.url to a database that all executors reach"
        )

    def _options(self, table: str) -> dict[str, str]:
        base_options = {
            "url": self.url,
            "dbtable": table,
            "user": self.user,
            "password": self.password,
        }
        non_null_options = {
            key: value for key, value in base_options.items() if value is not None
        }
        return {
            "numPartitions": str(self.connections),
            **self.options,
            **non_null_options,
        }

    def read(
        self,
        spark: SparkSession,
        table: str,
        partitioning: tuple[str, int, int] | None = None,
    ) -> DataFrame:
        """Read a table, or push down a parenthesized, aliased subquery to the database.

        ``partitioning`` gives an integer partition column and its lower and upper bounds. Each
        partition is read over a separate connection.
        """
        reader = spark.read.format("jdbc").options(
            **{"fetchsize": 10_000} | self._options(table)
        )
        if partitioning is not None:
            column, lower, upper = partitioning
            reader = reader.options(
                partitionColumn=column, lowerBound=lower, upperBound=upper
            )
        return reader.load()

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement that returns no rows. Spark must have accessed the database first."""
        driver_manager = getattr(spark.sparkContext._jvm, "java.sql.DriverManager")
        with closing(
            driver_manager.getConnection(self.url, self.user, self.password)
        ) as conn:
            conn.createStatement().execute(statement)

    def replace(
        self,
        table: str,
        df: DataFrame,
        column_types: str | None = None,
        truncate: bool = False,
    ) -> int:
        """Overwrite a table with ``df``, then validate and return its row count.

        With ``truncate``, an existing table is truncated instead of dropped, which preserves its
        schema, views and grants.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        The row count check detects this and the table is rewritten.
        """
        expected_count = df.count()
        for _ in range(_MAX_ATTEMPTS):
            if truncate:
                self._writer(df.limit(0), table, column_types).mode("ignore").save()
                self.execute(df.sparkSession, f"TRUNCATE TABLE {table}")
            mode = "append" if truncate else "overwrite"
            self._writer(df, table, column_types).mode(mode).save()
            count_df = self.read(
                df.sparkSession, f"(SELECT COUNT(*) AS n FROM {table}) counted"
            )
            if (actual_count := count_df.first()[0]) == expected_count:
                return expected_count
            logger.warning(
                "%s: wrote %d rows, found %d", table, expected_count, actual_count
            )
        raise RowCountError(
            f"{table}: wrote {expected_count} rows, found {actual_count}"
        )

    def _writer(
        self, df: DataFrame, table: str, column_types: str | None
    ) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(
            **{"batchsize": 10_000} | self._options(table)
        )
        return (
            writer.option("createTableColumnTypes", column_types)
            if column_types
            else writer
        )
