"""Input tables, read with their declared schemas.

A data folder stores each table as ``NAME.parquet``, either a single file or a folder of files. The output folder
of an upstream job can also be used as a data folder, so that jobs can be chained.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.rows import empty_dataframe
from trunkline.schemas import CUSTOMER_TABLES, SCHEMAS
from trunkline.sources.entries import CatalogEntry
from trunkline.sources.folders import Folder
from trunkline.sources.tables import Table


def get_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the Parquet paths of the named table under ``data_dir``."""
    default_paths = [f"{data_dir}/{name}.parquet"]
    if Folder(spark, data_dir).holds(f"{name}.parquet"):
        return default_paths
    return Table(spark, f"{data_dir}/{name}").paths() or default_paths


def publish_table(entry: CatalogEntry, data_dir: str, name: str) -> None:
    """Register a table in the catalog at its existing location, so that the entry reflects later changes."""
    spark = entry.spark
    schema = read_table(entry.spark, data_dir, name).schema
    if Folder(spark, data_dir).holds(f"{name}.parquet"):
        entry.show_path(Folder(spark, f"{data_dir}/{name}.parquet").uri, schema)
    else:
        Table(spark, f"{data_dir}/{name}").publish(entry, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        *get_table_paths(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_customer_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the seven customer tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in CUSTOMER_TABLES}


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, returning an empty DataFrame if it does not exist. Any other error is raised."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_dataframe(spark, SCHEMAS[name])
