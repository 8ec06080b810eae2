"""JDBC-backed store for serving tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import ID, SERVING_TABLES, Table
from cardflow.session import map_concurrently
from cardflow.sources.scratch import scratch_path
from cardflow.sources.store import ServingStore, Staged


class JdbcStore(ServingStore):
    """Serving tables accessed through JDBC. The JDBC driver must be on Spark's classpath.

    Each table is indexed on its key for lookups and range scans. Tables declare no constraints
    because the load jobs validate them in parallel before writing.

    Args:
        options: Spark JDBC data source options, such as ``user`` and ``password``.
        max_connections: maximum number of concurrent connections per table read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        super().__init__(spark, scratch_path(spark, "jdbc"))
        self._url = url
        self._connections = max_connections
        self._options = {
            "preferTimestampNTZ": "true",
            "batchsize": "10000",
            **(options or {}),
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel by key range, with predicate pushdown and column pruning."""
        quoted_key = self._dialect.quoteIdentifier(table.key)
        bounds_query = f"(SELECT MIN({quoted_key}) AS low_key, MAX({quoted_key}) AS high_key FROM {table.name}) bounds"
        min_key, max_key = self.spark.read.jdbc(
            self._url, bounds_query, properties=self._options
        ).first()
        return self.spark.read.jdbc(
            self._url,
            table.name,
            column=table.key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self._connections,
            properties=self._options,
        )

    def version(self, table: Table) -> str:
        """Return a checksum of the rows, since the database does not version tables."""
        return str(
            tuple(
                self.read(table)
                .agg(F.count("*"), F.bit_xor(F.xxhash64(*table.columns)))
                .first()
            )
        )

    def publish(self, staged_tables: Sequence[Staged]) -> None:
        """Load ``<table>_incoming`` staging tables in parallel, then replace the target rows in one transaction."""
        map_concurrently(
            lambda staged: self._overwrite(
                f"{staged.table.name}_incoming",
                staged.rows.select(staged.table.columns),
            ),
            staged_tables,
        )
        tables = [staged.table for staged in staged_tables]
        for table in tables:
            self._create_if_absent(table)
        self._run_in_transaction(
            [f"DELETE FROM {table.name}" for table in reversed(tables)]
            + [self._copy_incoming(table) for table in tables]
        )
        self._run_in_transaction(
            f"DROP TABLE {table.name}_incoming" for table in tables
        )

    def reset(self, tables: Sequence[Table] = SERVING_TABLES) -> None:
        for table in tables:
            self._create(table, "overwrite")

    def _create_if_absent(self, table: Table) -> None:
        try:
            self._create(table, "errorifexists")
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise

    def _create(self, table: Table, mode: str) -> None:
        self.spark.createDataFrame([], table.ddl).limit(0).write.jdbc(
            self._url, table.name, mode, self._options
        )
        if table.fields[0].type == ID:
            quoted_key = self._dialect.quoteIdentifier(table.key)
            self._run_in_transaction(
                [f"CREATE INDEX {table.name}_key ON {table.name} ({quoted_key})"]
            )

    def _overwrite(self, table_name: str, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self._connections)
        writer.jdbc(self._url, table_name, "overwrite", self._options)

    def _copy_incoming(self, table: Table) -> str:
        columns = ", ".join(map(self._dialect.quoteIdentifier, table.columns))
        return f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {table.name}_incoming"

    def _run_in_transaction(self, statements: Iterable[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
