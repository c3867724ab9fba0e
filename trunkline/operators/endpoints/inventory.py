"""Apply the allow-list policy to the endpoint inventory.

Admin API failures are recorded per row in ``api_error``, so a failing endpoint never prevents
the others from being processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, when

from trunkline.functions.arrays import matching_condition_names
from trunkline.functions.gateway import (
    KEEP,
    RESTRICT,
    ModelApprovalPolicy,
    build_blocking_gateway,
    has_monitoring,
    is_blocked,
)


def evaluate_policy(endpoints: DataFrame, policy: ModelApprovalPolicy) -> DataFrame:
    """Dry-run the policy, returning each endpoint's action and whether it would succeed."""
    error = when(policy.is_foundation(), col("api_error"))
    return endpoints.select(
        "endpoint_id",
        "workspace_id",
        "name",
        policy.is_foundation().alias("is_foundation"),
        policy.is_approved().alias("approved"),
        col("ai_gateway").isNotNull().alias("has_gateway"),
        policy.action().alias("action"),
        when(policy.is_unapproved(), 0).cast("bigint").alias("new_calls_per_minute"),
        error.isNull().alias("ok"),
        error.alias("error"),
    )


def count_outcomes(decisions: DataFrame) -> DataFrame:
    """Count approved, restricted and failed endpoints per workspace, excluding skipped ones."""
    ok, action = col("ok"), col("action")
    return decisions.groupBy("workspace_id").agg(
        count_if(ok & (action == KEEP)).alias("approved_count"),
        count_if(ok & (action == RESTRICT)).alias("restricted_count"),
        count_if(~ok).alias("error_count"),
    )


def apply_restrictions(endpoints: DataFrame, policy: ModelApprovalPolicy) -> DataFrame:
    """Return the inventory with the policy applied; ``replaced`` flags endpoints given a blocking gateway.

    Their existing gateway config is overwritten, not merged.
    """
    should_replace = policy.is_unapproved() & col("api_error").isNull()
    gateway = when(should_replace, build_blocking_gateway()).otherwise(
        col("ai_gateway")
    )
    return endpoints.withColumns({"ai_gateway": gateway, "replaced": should_replace})


def audit_gateways(endpoints: DataFrame, policy: ModelApprovalPolicy) -> DataFrame:
    """Check each foundation endpoint's current gateway against the policy, returning one row per finding."""
    gateway = col("ai_gateway")
    findings = matching_condition_names(
        {
            "unapproved_open": policy.is_unapproved() & ~is_blocked(gateway),
            "approved_blocked": policy.is_approved() & is_blocked(gateway),
            "approved_no_gateway": policy.is_approved() & gateway.isNull(),
            "settings_at_risk": policy.is_unapproved() & has_monitoring(gateway),
        }
    )
    foundation_endpoints = endpoints.filter(policy.is_foundation())
    return foundation_endpoints.select(
        "endpoint_id", explode(findings).alias("finding"), "workspace_id", "name"
    )
