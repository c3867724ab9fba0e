"""Data-quality checks on the seven customer tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, explode, lit, when

from trunkline.functions.customers import has_churned
from trunkline.functions.measures import zero_if_null
from trunkline.functions.times import is_month
from trunkline.operators.lookup import lookup_join
from trunkline.operators.rows import union_all


@dataclass(frozen=True)
class TableChecks:
    """Data-quality checks for one table.

    ``faults`` maps check names to row-level failure conditions; a condition that evaluates to null passes.
    ``orphan_check`` names the referential integrity check, which fails rows whose customer is missing from
    the ``refers_to`` table.
    """

    row_id: str
    faults: Mapping[str, Column]
    may_repeat: bool = False
    orphan_check: str = "unknown_customer"
    refers_to: str = "customers"

    @property
    def names(self) -> list[str]:
        """The names of all the table's checks."""
        return [
            *self.faults,
            self.orphan_check,
            *(["repeated_row"] if self.may_repeat else []),
        ]


def customer_table_checks() -> dict[str, TableChecks]:
    """Return the checks for the customer dataset, keyed by table name."""
    days_open = date_diff("resolved_date", "created_date")
    return {
        "customers": TableChecks(
            "customer_id",
            {"credit_range": ~col("credit_score").between(300, 850)},
            orphan_check="no_account",
            refers_to="accounts",
        ),
        "accounts": TableChecks(
            "account_id",
            {
                "negative_value": (col("monthly_charge") < 0)
                | (col("tenure_months") < 0)
            },
        ),
        "usage_data": TableChecks(
            "usage_id", {"bad_month": ~is_month(col("usage_month"))}, may_repeat=True
        ),
        "support_tickets": TableChecks(
            "ticket_id",
            {
                "resolution_mismatch": (days_open < 0)
                | (days_open != col("resolution_time_days"))
            },
        ),
        "billing_payments": TableChecks(
            "payment_id",
            {"late_mismatch": col("late_payment") != (col("days_late") > 0)},
            may_repeat=True,
        ),
        "network_quality": TableChecks(
            "quality_id",
            {"availability_range": ~col("network_availability").between(0, 100)},
            may_repeat=True,
        ),
        "churn_labels": TableChecks(
            "customer_id",
            {"date_mismatch": has_churned() != col("churn_date").isNotNull()},
        ),
    }


def find_failing_rows(
    tables: Mapping[str, DataFrame], checks: Mapping[str, TableChecks]
) -> DataFrame:
    """Return ``table_name``, ``row_id``, ``check_name`` and ``failed_rows`` for each check failure.

    ``failed_rows`` counts the failing rows, including duplicates. Each table's checks run in a single pass.
    """
    return union_all(
        _run_table_checks(tables[name], tables[spec.refers_to], spec).select(
            lit(name).alias("table_name"), "*"
        )
        for name, spec in checks.items()
    )


def summarise_checks(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, TableChecks],
    failures: DataFrame,
) -> DataFrame:
    """Return checked and failed row counts for every check, including checks with no failures."""
    row_counts = (
        tables[name]
        .agg(count("*").alias("checked_rows"))
        .withColumns({"table_name": lit(name), "check_name": explode(lit(spec.names))})
        for name, spec in checks.items()
    )
    return (
        union_all([*row_counts, failures.drop("row_id")])
        .groupBy("table_name", "check_name")
        .agg(
            F.max("checked_rows").alias("checked_rows"),
            zero_if_null(F.sum("failed_rows")).alias("failed_rows"),
        )
    )


def _run_table_checks(
    df: DataFrame, reference_df: DataFrame, spec: TableChecks
) -> DataFrame:
    flags = (condition.alias(name) for name, condition in spec.faults.items())
    flagged = df.select(col(spec.row_id).alias("row_id"), "customer_id", *flags)
    if spec.may_repeat:
        counted = flagged.groupBy(flagged.columns).agg(count("*").alias("copies"))
    else:
        counted = flagged.withColumn("copies", lit(1).cast("bigint"))

    reference_keys = (
        reference_df.select("customer_id").distinct().withColumn("known", lit(True))
    )
    row_count = col("copies")
    failure_counts = {name: when(col(name), row_count) for name in spec.faults}
    failure_counts[spec.orphan_check] = when(col("known").isNull(), row_count)
    failure_counts["repeated_row"] = row_count - 1
    return (
        lookup_join(
            counted,
            reference_keys,
            "customer_id",
            "left",
            spread_by="row_id",
            skewed_like=df,
        )
        .select("row_id", *(failure_counts[name].alias(name) for name in spec.names))
        .unpivot("row_id", spec.names, "check_name", "failed_rows")
        .filter(col("failed_rows") > 0)
    )
