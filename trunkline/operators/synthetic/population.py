"""The synthetic customer population and its expansion into numbered history rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from trunkline.functions.draws import HashSampler
from trunkline.functions.identifiers import (
    parse_id_number,
    is_padded_id,
    format_padded_id,
)
from trunkline.operators.ordered import Ordering, with_running_sum

CUSTOMER_PREFIX = "CUST"

# Each customer explodes into up to 80 history rows, so this is far below the usual row count per task.
_CUSTOMERS_PER_TASK = 100_000


def generate_customer_ids(spark: SparkSession, num_customers: int) -> DataFrame:
    """Generate the ``customer_id`` and ``number`` of customers 1 to ``num_customers``."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_customers // (40 * _CUSTOMERS_PER_TASK),
    )
    numbers_df = spark.range(1, num_customers + 1, numPartitions=num_partitions).toDF(
        "number"
    )
    return numbers_df.select(
        format_padded_id(CUSTOMER_PREFIX, col("number"), 6).alias("customer_id"),
        "number",
    )


def with_customer_number(df: DataFrame) -> DataFrame:
    """Parse ``number`` from ``customer_id``. Malformed IDs cannot seed the sampler, so their rows are dropped."""
    customer_id = col("customer_id")
    valid_df = df.filter(is_padded_id(customer_id, CUSTOMER_PREFIX))
    return valid_df.withColumn("number", parse_id_number(customer_id, CUSTOMER_PREFIX))


@dataclass(frozen=True)
class Population:
    """Numbered customers, ordered lexicographically by ID and reusable across history tables."""

    customers: DataFrame
    ordering: Ordering

    @classmethod
    def of(cls, customer_ids_df: DataFrame) -> "Population":
        """Build a population from a DataFrame with one row per ``customer_id`` and its ``number``."""
        customers_df = customer_ids_df.select("customer_id", "number")
        return cls(
            customers_df,
            Ordering.of(
                customers_df, ["customer_id"], rows_per_block=_CUSTOMERS_PER_TASK
            ),
        )

    def share(self, percent: int, salt: int) -> "Population":
        """Return a deterministic sample of ``percent`` % of the customers."""
        return replace(
            self,
            customers=self.customers.filter(
                HashSampler("customer_id").chance(salt, percent)
            ),
        )

    def fan_out(self, rows_per_customer: Column) -> DataFrame:
        """Explode each customer into one or more rows, with a 0-based ``step`` and a 1-based global ``row_no``.

        Row numbers are consecutive and derived from a running sum over the customers, so the much larger
        output is never sorted or shuffled.
        """
        row_count, step = col("rows"), col("step")
        row_no = col("last_no") - row_count + step + 1
        return (
            with_running_sum(
                self.customers.withColumn("rows", rows_per_customer),
                self.ordering,
                row_count,
                "last_no",
            )
            .withColumn("step", explode(sequence(lit(0), row_count - 1, lit(1))))
            .select("customer_id", "number", step, row_no.alias("row_no"))
        )
