"""Churn scorecard reports: account scores, revenue at risk, call lists and calibration."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from trunkline.functions.customers import is_active
from trunkline.functions.measures import sum_amounts, ratio
from trunkline.functions.scorecard import CHURN_SCORECARD, HIGH_RISK_SCORE, Scorecard
from trunkline.operators.churn.rates import customer_count_aggregates
from trunkline.operators.ranking import top_per_group

SCORE_COLUMN = "churn_probability_score"


def compute_score_breakdown(
    accounts: DataFrame, scorecard: Scorecard = CHURN_SCORECARD
) -> DataFrame:
    """Return each account's score, its points per factor and whether the score was capped."""
    return accounts.select(
        "account_id",
        "customer_id",
        *(
            scorecard.points(factor).alias(f"{factor}_points")
            for factor in scorecard.factors
        ),
        scorecard.score().alias(SCORE_COLUMN),
        scorecard.capped().alias("capped"),
    )


def compute_expected_losses(
    labelled_accounts: DataFrame, scorecard: Scorecard = CHURN_SCORECARD
) -> DataFrame:
    """Return active accounts with their score and ``expected_loss``, the score-weighted monthly charge."""
    loss = col("monthly_charge") * col(SCORE_COLUMN).cast("int") * lit(Decimal("0.01"))
    scored = labelled_accounts.filter(is_active()).withColumn(
        SCORE_COLUMN, scorecard.score()
    )
    return scored.withColumn("expected_loss", loss.cast("decimal(38,4)"))


def revenue_at_risk(
    losses: DataFrame, high_risk_score: int = HIGH_RISK_SCORE
) -> DataFrame:
    """Aggregate the output of ``compute_expected_losses`` by plan and contract type."""
    return losses.groupBy("plan_type", "contract_type").agg(
        count("*").alias("active_customers"),
        count_if(col(SCORE_COLUMN) > high_risk_score).alias("high_risk_customers"),
        sum_amounts("monthly_charge").alias("monthly_revenue"),
        sum_amounts("expected_loss", places=4).alias("expected_loss"),
    )


def build_call_list(
    losses: DataFrame, customers: DataFrame, max_per_state: int
) -> DataFrame:
    """Rank customers with a positive ``expected_loss`` and return the top ``max_per_state`` in each state."""
    candidates = losses.filter(col("expected_loss") > 0).join(customers, "customer_id")
    ranked = top_per_group(
        candidates,
        ["state"],
        [desc("expected_loss"), "customer_id"],
        max_per_state,
        "call_rank",
    )
    return ranked.select(
        "state", "call_rank", "customer_id", SCORE_COLUMN, "expected_loss"
    )


def compute_calibration(
    labelled_accounts: DataFrame, scorecard: Scorecard = CHURN_SCORECARD
) -> DataFrame:
    """Compute observed churn per score, plus precision and recall with that score as an inclusive threshold."""
    scores = labelled_accounts.groupBy(scorecard.score().alias(SCORE_COLUMN)).agg(
        *customer_count_aggregates()
    )
    # Unpartitioned windows are safe here: there is one row per score, regardless of the number of accounts.
    cumulative_window = Window.orderBy(desc(SCORE_COLUMN))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("churned").over(cumulative_window)
    return scores.withColumns(
        {
            "observed_share": ratio("churned", "customers"),
            "cutoff_precision": ratio(
                true_positives, F.sum("customers").over(cumulative_window)
            ),
            "cutoff_recall": ratio(true_positives, F.sum("churned").over(total_window)),
        }
    )
