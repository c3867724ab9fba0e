"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import read_input_rows, collect_sorted_tuples
from trunkline.plans import endpoints, operations


@pytest.fixture(params=["sample", "awkward", "crowded", "empty"])
def folder(request, test_data, awkward, data):
    if request.param == "crowded":
        return data.fill(
            network_quality=[
                {
                    "quality_id": str(n),
                    "customer_id": "fleet",
                    "measurement_date": date(2024, 1, 1),
                    "latency_ms": Decimal(n * n % 9973),
                }
                for n in range(60_000)
            ],
            serving_endpoints=[
                {"endpoint_id": 1, "workspace_id": 1, "name": "hosted-busy"}
            ],
            endpoint_calls=[
                {
                    "request_id": n,
                    "endpoint_id": 1,
                    "requester": f"user {n % 70_000}",
                    "request_time": datetime(2024, 1, 1 + n % 3),
                }
                for n in range(120_000)
            ],
        )
    return {
        "sample": str(test_data / "sf0.01"),
        "awkward": awkward,
        "empty": data.path,
    }[request.param]


def test_latency_percentile_rank_error_is_within_one_percent(
    spark, folder, no_broadcast
):
    state_by_customer = {
        row["customer_id"]: row["state"] for row in read_input_rows(folder, "customers")
    }
    latencies_by_group = defaultdict(dict)
    for row in read_input_rows(folder, "network_quality"):
        if row["latency_ms"] is not None:
            group_key = (
                state_by_customer.get(row["customer_id"]),
                row["measurement_date"].replace(day=1),
            )
            latencies_by_group[group_key][row["quality_id"]] = float(row["latency_ms"])

    rows = collect_sorted_tuples(operations.network_percentiles_approx(spark, folder))
    assert len(rows) == len(latencies_by_group)
    for state, month, count, *estimates in rows:
        values = list(latencies_by_group[state, month].values())
        assert count == len(values)
        assert (
            min(values) <= estimates[0] <= estimates[1] <= estimates[2] <= max(values)
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * count - 1
            )


def test_distinct_requester_count_error_is_within_three_percent(
    spark, folder, no_broadcast
):
    endpoint_names = {
        row["endpoint_id"]: row["name"] or ""
        for row in read_input_rows(folder, "serving_endpoints")
    }
    requesters_by_group = defaultdict(set)
    for call in read_input_rows(folder, "endpoint_calls"):
        if (name := endpoint_names.get(call["endpoint_id"], "")).startswith("hosted-"):
            for day in (call["request_time"].date(), None):
                requesters_by_group[name, day].add(call["requester"])

    estimates = {
        (name, day): count
        for name, day, count in collect_sorted_tuples(
            endpoints.distinct_requesters_approx(spark, folder)
        )
    }
    assert estimates == pytest.approx(
        {key: len(users - {None}) for key, users in requesters_by_group.items()},
        rel=0.03,
    )
