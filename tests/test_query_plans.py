"""Physical plan checks for scalability: join strategies, Python UDFs, column pruning, pushdown and shuffles."""

import inspect
import re

import pytest

from tests.support import get_physical_plan
from trunkline.jobs import get_all_jobs
from trunkline.plans import churn, conversations, recordings

# Read-only jobs. They persist nothing, so the result's physical plan covers all of their work.
REPORTS = {
    name: job
    for name, job in get_all_jobs().items()
    if not {"output", "models", "schema"} & inspect.signature(job).parameters.keys()
}


def get_scanned_columns(df):
    """Return the set of columns read by each Parquet scan in the physical plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_and_python_udfs(spark, awkward, name):
    plan = get_physical_plan(REPORTS[name](spark, awkward))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )


def test_unprocessed_audio_query_prunes_document_columns(spark, awkward):
    unprocessed_df = recordings.find_unprocessed_audio_files(spark, awkward)
    assert get_scanned_columns(unprocessed_df) == [
        {"file_key", "bucket", "size_bytes", "last_modified"},
        {"file_key"},
    ]
    assert "EqualTo(bucket,audio.example)" in get_physical_plan(unprocessed_df)


def test_high_risk_view_uses_column_pruning_and_predicate_pushdown(spark, awkward):
    high_risk_df = churn.high_risk_customers(spark, awkward)
    assert {"customer_id", "satisfaction_score"} in get_scanned_columns(high_risk_df)
    assert "EqualTo(churned,0)" in get_physical_plan(high_risk_df)


@pytest.mark.parametrize(
    "job",
    [
        conversations.transcript_words,
        conversations.utterance_text,
        conversations.speaker_talk_time,
        conversations.call_silences,
        conversations.speaker_turns,
    ],
)
def test_per_call_jobs_use_one_scan_and_one_shuffle(spark, awkward, job):
    result_df = job(spark, awkward)
    assert get_scanned_columns(result_df) == [
        {"job_name", "transcript_json", "ingestion_timestamp"}
    ]
    assert get_physical_plan(result_df).count("Exchange") == 1
