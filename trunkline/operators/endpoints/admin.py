"""Enforce the allow-list on the serving platform through its admin API.

See ``operators.remote`` for rate limiting and error handling.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from trunkline.functions.gateway import (
    RESTRICT,
    ModelApprovalPolicy,
    build_blocking_gateway,
)
from trunkline.operators.remote import RateLimits, Record, Throttle, run_in_workers
from trunkline.session import register_pickle_by_value

register_pickle_by_value(__name__)

ADMIN_RESPONSE_SCHEMA = """
    endpoint_id bigint, workspace_id bigint, name string, action string, has_gateway boolean, ok boolean,
    error string, tries int"""


class EndpointAdmin(Protocol):
    """Client for the platform's admin API. ``endpoint`` is a row of the endpoint inventory."""

    def get_gateway(self, endpoint: Record) -> Record | None:
        """Return the endpoint's current gateway config, or None if it has none."""

    def put_gateway(self, endpoint: Record, gateway: Record) -> None:
        """Overwrite the endpoint's entire gateway config."""


def enforce_policy(
    endpoints: DataFrame,
    policy: ModelApprovalPolicy,
    connect: Callable[[], EndpointAdmin],
    rate_limits: RateLimits,
) -> DataFrame:
    """Block unapproved foundation endpoints and fetch the gateway config of approved ones.

    Returns one row per foundation endpoint; ``has_gateway`` is the resulting state, or null on error.
    Evaluating the result calls the API, so materialise it before use. ``connect`` runs on the executors.
    """

    def process_requests(requests: Iterable[Record]) -> Iterator[Record]:
        client = connect()
        throttle = Throttle(
            rate_limits.clock(), rate_limits, rate_limits.requests_per_second
        )
        return (_execute_action(request, client, throttle) for request in requests)

    requests_df = endpoints.filter(policy.is_foundation()).select(
        struct("*").alias("endpoint"),
        policy.action().alias("action"),
        build_blocking_gateway().alias("gateway"),
    )
    return run_in_workers(
        requests_df,
        "endpoint.endpoint_id",
        rate_limits.lanes,
        process_requests,
        ADMIN_RESPONSE_SCHEMA,
    )


def _execute_action(
    request: Record, client: EndpointAdmin, throttle: Throttle
) -> Record:
    endpoint = request["endpoint"]
    should_restrict = request["action"] == RESTRICT
    if should_restrict:
        attempts = list(
            throttle.attempts(client.put_gateway, endpoint, request["gateway"])
        )
    else:
        attempts = list(throttle.attempts(client.get_gateway, endpoint))
    last_attempt = attempts[-1]
    return {
        "endpoint_id": endpoint["endpoint_id"],
        "workspace_id": endpoint["workspace_id"],
        "name": endpoint["name"],
        "action": request["action"],
        "has_gateway": (
            None
            if last_attempt.error
            else should_restrict or last_attempt.result is not None
        ),
        "ok": last_attempt.error is None,
        "error": last_attempt.error,
        "tries": len(attempts),
    }
