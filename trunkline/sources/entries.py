"""External tables and views over existing Parquet files. Dropping a catalog entry never deletes data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a simple or multipart SQL identifier."""
    return ".".join(map(_quote_identifier_part, name.split(".")))


def quote_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogEntry:
    """A catalog table or view, identified by its qualified name. Its comment records the source path."""

    spark: SparkSession
    name: str

    def source(self) -> str | None:
        """Return the entry's source path, or ``None`` if the entry does not exist."""
        catalog = self.spark.catalog
        return (
            catalog.getTable(quote_identifier(self.name)).description
            if catalog.tableExists(quote_identifier(self.name))
            else None
        )

    def columns(self) -> StructType:
        """Return the schema of the table or view."""
        return self.spark.table(quote_identifier(self.name)).schema

    def show_path(self, path: str, schema: StructType) -> None:
        """Register a Parquet file or folder as a view, so that the file listing is refreshed on every read."""
        cast_exprs = (
            f"CAST({_quote_identifier_part(f.name)} AS {f.dataType.simpleString()}) AS {_quote_identifier_part(f.name)}"
            for f in schema
        )
        self.drop()
        self.spark.sql(
            f"CREATE VIEW {quote_identifier(self.name)} COMMENT {quote_literal(path)} "
            f"AS SELECT {', '.join(cast_exprs)} FROM parquet.{_quote_identifier_part(path)}"
        )

    def show_loads(
        self,
        folder: str,
        load_paths: Mapping[int, str],
        schema: StructType,
        numbered: bool,
    ) -> None:
        """Register loads as an external table: one ``load_no`` partition each if ``numbered``, else a single load.

        A partitioned table is built under a staging name first, so that readers never see it with loads missing.
        """
        table_ddl = f"({schema.toDDL()}) USING parquet COMMENT {quote_literal(folder)}"
        if not numbered:
            (path,) = load_paths.values()
            self.drop()
            self.spark.sql(
                f"CREATE TABLE {quote_identifier(self.name)} {table_ddl} LOCATION {quote_literal(path)}"
            )
            return

        staging = CatalogEntry(self.spark, f"{self.name}_draft")
        staging.drop()
        partitions = (
            f"PARTITION (load_no = {load_no}) LOCATION {quote_literal(path)}"
            for load_no, path in load_paths.items()
        )
        self.spark.sql(
            f"CREATE TABLE {quote_identifier(staging.name)} {table_ddl} PARTITIONED BY (load_no bigint) LOCATION {quote_literal(folder)}"
        )
        self.spark.sql(
            f"ALTER TABLE {quote_identifier(staging.name)} ADD {' '.join(partitions)}"
        )
        self.drop()
        self.spark.sql(
            f"ALTER TABLE {quote_identifier(staging.name)} RENAME TO {_quote_identifier_part(self.name.rpartition('.')[2])}"
        )

    def drop(self) -> None:
        """Drop the entry if it exists. Raises for a managed table, since dropping it would delete its files."""
        name = quote_identifier(self.name)
        if self.spark.catalog.tableExists(name):
            table_type = self.spark.catalog.getTable(name).tableType
            if table_type not in ("EXTERNAL", "VIEW"):
                raise ValueError(
                    f"{name} is not an external table; drop it yourself or use another schema"
                )
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _quote_identifier_part(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"
