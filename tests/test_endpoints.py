"""Tests for endpoint policy enforcement: persisted tables, idempotency and custom allow-lists."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_matches_sql,
    rows_of,
    read_output_table,
    collect_sorted_tuples,
)
from trunkline.functions.gateway import ModelApprovalPolicy
from trunkline.plans import endpoints
from trunkline.specs import load_expected_sql

SQL = load_expected_sql()


def test_restriction_run_writes_inventory_and_log_with_same_counts_on_rerun(
    spark, awkward, data, output
):
    counts_df = endpoints.endpoint_restriction_run(spark, awkward, output=output)
    inventory_df = read_output_table(counts_df, output, "serving_endpoints")
    assert_matches_sql(
        inventory_df.drop("workspace_id", "api_error"),
        SQL["endpoint_gateway_update"],
        awkward,
    )
    assert_matches_sql(
        read_output_table(counts_df, output, "endpoint_actions"),
        SQL["endpoint_policy_decisions"],
        awkward,
    )

    updated_dir = data.fill(serving_endpoints=rows_of(inventory_df.drop("replaced")))
    assert collect_sorted_tuples(
        endpoints.endpoint_restriction_run(spark, updated_dir)
    ) == collect_sorted_tuples(counts_df)


def test_gateway_update_is_idempotent_and_writes_only_changed_rows(
    spark, awkward, output
):
    endpoints.endpoint_gateway_update(spark, awkward, output=output)
    rerun_df = endpoints.endpoint_gateway_update(spark, awkward, output=output)
    assert_matches_sql(rerun_df, SQL["endpoint_gateway_update"], awkward)

    table = endpoints.get_inventory_table(spark, output)
    assert (
        table.read_loads(table.loads()[-1:]).count()
        == rerun_df.filter("replaced").count()
        < rerun_df.count()
    )


@pytest.mark.parametrize(
    ("policy", "actions"),
    [
        (
            ModelApprovalPolicy("shared/", ("shared/a", "own")),
            ["KEEP", "RESTRICT", "SKIP", "SKIP"],
        ),
        (ModelApprovalPolicy("", ()), ["RESTRICT", "RESTRICT", "RESTRICT", "SKIP"]),
    ],
)
def test_prefix_and_allow_list_are_configurable(spark, data, policy, actions):
    rows = [
        {"endpoint_id": n, "workspace_id": 1, "name": name}
        for n, name in enumerate(["shared/a", "shared/b", "own", None])
    ]
    decisions_df = endpoints.endpoint_policy_decisions(
        spark, data.fill(serving_endpoints=rows), policy=policy
    )
    assert [
        action
        for _, action in collect_sorted_tuples(decisions_df, "endpoint_id", "action")
    ] == actions


def test_restriction_run_fails_without_inventory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        endpoints.endpoint_restriction_run(spark, str(tmp_path))
