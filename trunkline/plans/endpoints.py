"""Jobs that enforce an allow-list on model endpoints and analyse their call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trunkline.functions.gateway import DEFAULT_POLICY, ModelApprovalPolicy
from trunkline.operators.endpoints import inventory, limits, requesters
from trunkline.schemas import SCHEMAS
from trunkline.sources.inputs import read_table, read_tables
from trunkline.sources.tables import KeyedTable, save_tables, make_unique_label
from trunkline.sources.workspace import resolve_output_folder


def get_inventory_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored copy of the endpoint inventory that the policy updates."""
    schema = SCHEMAS["serving_endpoints"] + ", replaced boolean"
    return KeyedTable(spark, f"{folder}/endpoint_inventory", schema, ["endpoint_id"])


def apply_policy(table: KeyedTable, policy: ModelApprovalPolicy) -> None:
    """Upsert blocking gateway configs into the inventory table. Only restricted endpoints are written."""
    table.upsert(
        inventory.apply_restrictions(table.read(), policy).filter("replaced"),
        make_unique_label("policy"),
    )


def endpoint_policy_decisions(
    spark: SparkSession, data_dir: str, *, policy: ModelApprovalPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Dry-run the policy and report whether it skips, keeps or restricts each endpoint."""
    return inventory.evaluate_policy(
        read_table(spark, data_dir, "serving_endpoints"), policy
    )


def endpoint_restriction_run(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: ModelApprovalPolicy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Block unapproved models, save the updated inventory and an action log, and count outcomes by workspace."""
    endpoints = read_table(spark, data_dir, "serving_endpoints")
    output_tables = {
        "serving_endpoints": inventory.apply_restrictions(endpoints, policy),
        "endpoint_actions": inventory.evaluate_policy(endpoints, policy),
    }
    return inventory.count_outcomes(
        save_tables(spark, output_tables, output)["endpoint_actions"]
    )


def endpoint_gateway_update(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: ModelApprovalPolicy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Apply the policy to the inventory table, initialising it from ``data_dir`` on the first run."""
    table = get_inventory_table(spark, resolve_output_folder(spark, output))
    table.start_from(
        read_table(spark, data_dir, "serving_endpoints").withColumn(
            "replaced", lit(False)
        )
    )
    apply_policy(table, policy)
    return table.read().select("endpoint_id", "name", "ai_gateway", "replaced")


def gateway_compliance_audit(
    spark: SparkSession, data_dir: str, *, policy: ModelApprovalPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report unblocked unapproved models, blocked or unmonitored approved ones, and settings lost by blocking."""
    return inventory.audit_gateways(
        read_table(spark, data_dir, "serving_endpoints"), policy
    )


def rate_limit_decisions(
    spark: SparkSession, data_dir: str, *, policy: ModelApprovalPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Check each logged call against its endpoint's calls-per-minute limit after the policy is applied."""
    return limits.admit_calls(*_read_calls_and_endpoints(spark, data_dir), policy)


def token_limit_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: ModelApprovalPolicy = DEFAULT_POLICY,
    budget: int = 10_000,
) -> DataFrame:
    """Report the traffic a tokens-per-minute budget allows and rejects, per foundation endpoint and minute."""
    return limits.admit_tokens(
        *_read_calls_and_endpoints(spark, data_dir), policy, budget
    )


def user_limit_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a user exceeds an endpoint's per-user rate limit and count the rejected calls."""
    return limits.find_throttled_users(*_read_calls_and_endpoints(spark, data_dir))


def endpoint_limit_sizing(
    spark: SparkSession, data_dir: str, *, policy: ModelApprovalPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute typical and peak call rates of approved endpoints to help size their rate limits."""
    return limits.compute_call_rates(
        *_read_calls_and_endpoints(spark, data_dir), policy
    )


def approved_gateway_proposals(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: ModelApprovalPolicy = DEFAULT_POLICY,
    headroom: float = 1.5,
    least_calls: int = 10,
) -> DataFrame:
    """Propose gateway configs for approved endpoints that have none, with rate limits sized to their traffic."""
    return limits.propose_gateways(
        *_read_calls_and_endpoints(spark, data_dir), policy, headroom, least_calls
    )


def restriction_impact(
    spark: SparkSession, data_dir: str, *, policy: ModelApprovalPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report which users would have calls rejected once unapproved models are blocked, and how often."""
    return requesters.restriction_impact(
        *_read_calls_and_endpoints(spark, data_dir), policy
    )


def distinct_requesters_approx(
    spark: SparkSession, data_dir: str, *, policy: ModelApprovalPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the number of distinct users of each foundation model, per day and overall."""
    return requesters.estimate_distinct_requesters(
        *_read_calls_and_endpoints(spark, data_dir), policy
    )


def heavy_requesters_approx(
    spark: SparkSession, data_dir: str, *, percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters: requesters that each make at least the given percentage of all calls."""
    return requesters.find_heavy_requesters(
        read_table(spark, data_dir, "endpoint_calls"), percent
    )


def _read_calls_and_endpoints(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "endpoint_calls", "serving_endpoints")
