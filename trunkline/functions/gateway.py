"""Allow-list policy for model endpoints, and expressions to read and build their gateway settings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    exists,
    lit,
    struct,
    when,
)

from trunkline.functions.measures import zero_if_null

SKIP, KEEP, RESTRICT = "SKIP", "KEEP", "RESTRICT"

# Rate limit scopes: all calls to the endpoint, or each user's calls.
PER_ENDPOINT, PER_USER = "endpoint", "user"


@dataclass(frozen=True)
class ModelApprovalPolicy:
    """Allow-list policy for foundation model endpoints, which are identified by their name prefix.

    Names must match exactly. The expressions read the ``name`` column and never return null.
    """

    prefix: str = "hosted-"
    approved_names: tuple[str, ...] = (
        "hosted-alder-70b",
        "hosted-alder-400b",
        "hosted-birch-4",
    )

    def is_foundation(self) -> Column:
        """Return whether the endpoint serves a foundation model and is therefore subject to the policy."""
        return col("name").isNotNull() & col("name").startswith(self.prefix)

    def is_approved(self) -> Column:
        """Return whether the endpoint serves a foundation model that the policy allows."""
        return self.is_foundation() & col("name").isin(list(self.approved_names))

    def is_unapproved(self) -> Column:
        """Return whether the endpoint serves a foundation model that the policy blocks."""
        return self.is_foundation() & ~col("name").isin(list(self.approved_names))

    def action(self) -> Column:
        """Return the policy action for the endpoint: ``RESTRICT``, ``KEEP`` or ``SKIP``."""
        return (
            when(self.is_unapproved(), RESTRICT)
            .when(self.is_approved(), KEEP)
            .otherwise(SKIP)
        )


DEFAULT_POLICY = ModelApprovalPolicy()


def calls_per_minute(gateway: Column, scope: str = PER_ENDPOINT) -> Column:
    """Return the gateway's lowest per-minute rate limit for ``scope``, or null if it has none."""
    limits = F.filter(
        gateway["rate_limits"],
        lambda limit: (limit["key"] == scope) & (limit["renewal_period"] == "minute"),
    )
    return array_min(limits["calls"])


def is_blocked(gateway: Column) -> Column:
    """Return whether the gateway has an endpoint-wide limit of zero calls for any period. Never null."""
    limits = gateway["rate_limits"]
    has_zero_limit = exists(
        limits, lambda limit: (limit["key"] == PER_ENDPOINT) & (limit["calls"] == 0)
    )
    return has_zero_limit.eqNullSafe(True)


def has_monitoring(gateway: Column) -> Column:
    """Return whether the gateway tracks usage, logs requests or has guardrails."""
    return (
        gateway["usage_tracking"]
        | gateway["inference_table"].isNotNull()
        | (array_size(gateway["guardrails"]) > 0)
    )


def build_rate_limited_gateway(
    max_calls: Column, usage_tracking: bool | None = None
) -> Column:
    """Build gateway settings that allow ``max_calls`` calls per minute, with no request logging or guardrails."""
    limit = struct(
        lit(PER_ENDPOINT).alias("key"),
        lit("minute").alias("renewal_period"),
        max_calls.cast("bigint").alias("calls"),
    )
    return struct(
        array(limit).alias("rate_limits"),
        lit(usage_tracking).cast("boolean").alias("usage_tracking"),
        lit(None).cast("string").alias("inference_table"),
        lit(None).cast("array<string>").alias("guardrails"),
    )


def build_blocking_gateway() -> Column:
    """Build gateway settings that block all calls and leave everything else unset."""
    return build_rate_limited_gateway(lit(0))


def call_tokens() -> Column:
    """Return the sum of a logged call's input and output tokens, treating null as 0."""
    return zero_if_null("input_tokens").cast("bigint") + zero_if_null("output_tokens")
