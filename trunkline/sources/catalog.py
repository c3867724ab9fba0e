"""Register stored tables and views in a catalog schema so that they can be queried with SQL."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trunkline.sources.entries import CatalogEntry, quote_identifier, quote_literal
from trunkline.sources.folders import Folder, OwnedFolders
from trunkline.sources.tables import Table


class Schema:
    """A catalog schema, created if missing, and the storage location of its tables.

    ``name`` may be catalog-qualified. If ``location`` is omitted, the catalog's default is used. An instance is
    scoped to one run: its tables can only expire loads that were written through that instance.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location = location and Folder(spark, location).uri
        location_clause = f" LOCATION {quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)}{location_clause}"
        )
        self.location: str = location or spark.catalog.getDatabase(name).locationUri
        self._own = OwnedFolders()

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return quote_identifier(f"{self.name}.{name}")

    def entry(self, name: str) -> CatalogEntry:
        """Return the catalog entry for ``name``, which may not exist yet."""
        return CatalogEntry(self.spark, f"{self.name}.{name}")

    def table(self, name: str, schema_ddl: str | None = None) -> Table:
        """Return the stored table for ``name``, which may not exist yet."""
        return Table(self.spark, f"{self.location}/{name}", schema_ddl, self._own)

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.qualified(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, register it in the catalog and return the stored rows."""
        table = self.table(name)
        stored = table.replace(df)
        table.publish(self.entry(name), stored.schema)
        return stored

    def register_loads(self, name: str, schema_ddl: str | None = None) -> None:
        """Register an append table in the catalog, with one ``load_no`` partition per committed load."""
        table = self.table(name)
        table.publish(
            self.entry(name),
            StructType.fromDDL(schema_ddl) if schema_ddl else table.read().schema,
            numbered=True,
        )

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view. Its query runs on every read, so it reflects later changes."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def drop(self, tables: Iterable[str] = (), views: Iterable[str] = ()) -> None:
        """Drop views and tables from the catalog if they exist, without deleting their data files."""
        for view in views:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(view)}")
        for table in tables:
            self.entry(table).drop()
