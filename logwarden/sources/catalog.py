"""Register warehouse tables and views in the Spark catalog for SQL queries and dashboards."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Catalog:
    """Catalog entries for the tables under ``root``, with one database per layer."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def point_table(self, name: str, path: str, schema: StructType) -> str:
        """Register ``layer.table`` as an external table at ``path`` and return its catalog name."""
        name = self._in_its_database(name)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"the catalog already has a {name} that it manages itself"
                )
            if self.spark.table(name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}"
                )
                return name
            # Dropping an external table does not delete its data files.
            self.spark.sql(f"DROP TABLE {name}")
        catalog.createTable(name, path, "parquet", schema)
        return name

    def replace_view(self, name: str, query: str) -> str:
        """Create or replace the view ``layer.view`` and return its catalog name."""
        name = self._in_its_database(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return name

    def _in_its_database(self, name: str) -> str:
        layer = name.split(".")[0]
        database = self.prefix + layer
        if not self.spark.catalog.databaseExists(database):
            location = _quote_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
        return self.prefix + name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
