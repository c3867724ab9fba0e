"""Fault injection job that exercises ingest crash recovery on real storage, using a copy of the ledger."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from trunkline.operators.calls.discovery import DEFAULT_LOCATION, AudioLocation
from trunkline.operators.rows import union_all
from trunkline.plans import AS_OF
from trunkline.plans.ingest import IngestPipeline
from trunkline.schemas import LEDGER_TABLE, SCHEMAS
from trunkline.sources.catalog import Schema
from trunkline.sources.inputs import read_optional_table, read_tables
from trunkline.sources.tables import SUCCESS_MARKER_OPTION, Load, Table
from trunkline.sources.workspace import resolve_output_folder


class SimulatedRunFailure(Exception):
    """Raised to deliberately interrupt an ingest run."""


class _FailingLedgerTable(Table):
    """Simulates the worst-case failure: the new ledger files are written but not yet committed."""

    def _write(self, df: DataFrame, load: Load) -> None:
        df.write.option(SUCCESS_MARKER_OPTION, False).parquet(self.path_of(load))
        raise SimulatedRunFailure(self.path_of(load))


class _FaultInjectingSchema(Schema):
    def table(self, name: str, columns: str | None = None) -> Table:
        table_cls = _FailingLedgerTable if name == LEDGER_TABLE else Table
        return table_cls(self.spark, f"{self.location}/{name}", columns)


def simulate_transcription_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    location: AudioLocation = DEFAULT_LOCATION,
    schema: str = "trunkline_recovery_drill",
    first_run_time: datetime = datetime(2024, 10, 20),
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Simulate two scheduled runs, interrupting the second mid-write and then restarting it.

    Returns each job's ledger row count and the run that first ingested it (0 for pre-existing jobs).
    """
    folder = resolve_output_folder(spark, output)
    inputs = read_tables(spark, data_dir, "bucket_objects", "job_events")

    initial_pipeline = IngestPipeline(Schema(spark, schema, folder), location)
    initial_pipeline.adopt(read_optional_table(spark, data_dir, LEDGER_TABLE))
    initial_pipeline.run(*inputs, first_run_time, submitted_before=first_run_time)
    with suppress(SimulatedRunFailure):
        IngestPipeline(_FaultInjectingSchema(spark, schema, folder), location).run(
            *inputs, run_time
        )

    restarted_pipeline = IngestPipeline(Schema(spark, schema, folder), location)
    restarted_pipeline.run(*inputs, run_time)

    ledger = restarted_pipeline.schema.table(LEDGER_TABLE, SCHEMAS[LEDGER_TABLE])
    ledger_with_run = union_all(
        ledger.read_loads([load]).withColumn("run", lit(run_index))
        for run_index, load in enumerate(ledger.loads())
    )
    return ledger_with_run.groupBy("job_name").agg(
        count("*").alias("ledger_rows"), F.min("run").alias("first_run")
    )
