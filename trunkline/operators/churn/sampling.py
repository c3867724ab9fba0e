"""Sample customers consistently across all customer tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from trunkline.functions.draws import HashSampler
from trunkline.operators.lookup import lookup_join
from trunkline.operators.rows import union_all

_COUNT_COLUMNS = {
    "accounts": "account_rows",
    "usage_data": "usage_rows",
    "support_tickets": "ticket_rows",
    "billing_payments": "payment_rows",
    "network_quality": "network_rows",
    "churn_labels": "label_rows",
}


def sample_customers(
    tables: Mapping[str, DataFrame], percent: int, salt: int
) -> dict[str, DataFrame]:
    """Take a deterministic ``percent`` % sample of ``customers``, keeping all their rows in the other tables.

    The hash filter is applied as each table is scanned; the semi join only removes orphan rows.
    """
    sampled = {
        name: df.filter(HashSampler("customer_id").chance(salt, percent))
        for name, df in tables.items()
    }
    customers = sampled.pop("customers")

    def drop_orphan_rows(df: DataFrame) -> DataFrame:
        id_col = df.columns[0]
        customer_ids = customers.select("customer_id")
        return lookup_join(
            df, customer_ids, "customer_id", "left_semi", spread_by=id_col
        ).select(df.columns)

    return {"customers": customers} | {
        name: drop_orphan_rows(df) for name, df in sampled.items()
    }


def count_rows_per_customer(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each customer's rows in each table, in one aggregation and without joins."""
    tagged = union_all(
        df.select("customer_id", lit(name).alias("table"))
        for name, df in tables.items()
    )
    counts = (
        count_if(col("table") == name).alias(column)
        for name, column in _COUNT_COLUMNS.items()
    )
    return tagged.groupBy("customer_id").agg(*counts)
