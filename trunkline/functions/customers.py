"""Column expressions for coded values in the customer tables. Statuses must match exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def has_churned() -> Column:
    """Return whether the customer is labelled as churned, with or without a churn date."""
    return col("churned") == 1


def is_active() -> Column:
    """Return whether the customer is labelled as not churned."""
    return col("churned") == 0


def payment_failed() -> Column:
    """Return whether a payment failed. Pending payments do not count as failed."""
    return col("payment_status") == "Failed"


def payment_succeeded() -> Column:
    """Return whether a payment or refund succeeded."""
    return col("payment_status") == "Success"


def valid_rating() -> Column:
    """Return a ticket's satisfaction score if it is between 1 and 5, otherwise null."""
    return when(col("satisfaction_score").between(1, 5), col("satisfaction_score"))
