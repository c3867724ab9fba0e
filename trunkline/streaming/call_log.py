"""Streaming jobs over the endpoint call log: traffic per minute, and alerts on calls to blocked models."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    first,
    floor,
    inline,
    lit,
    struct,
    when,
)

from trunkline.functions.gateway import DEFAULT_POLICY, ModelApprovalPolicy, call_tokens
from trunkline.functions.times import (
    epoch_micros,
    interval,
    minute_number,
    minute_start,
)
from trunkline.operators.lookup import lookup_join, prefilter_by_keys
from trunkline.operators.rows import union_all
from trunkline.session import cached
from trunkline.sources.inputs import read_table
from trunkline.sources.tables import KeyedTable, Table
from trunkline.sources.workspace import resolve_output_folder
from trunkline.streaming.feeds import backfill, create_table_source
from trunkline.streaming.repeats import pre_deduplicate
from trunkline.streaming.runner import StreamJob

ALLOWED_DELAY = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=5)

# The leading minute numbers are part of the keys, so that a batch can skip old rows at scan time.
_MINUTE_COUNTS_SCHEMA = "minute bigint, endpoint_id bigint, minute_start timestamp_ntz, calls bigint, tokens bigint"
_SESSIONS_SCHEMA = """
    last_minute bigint, endpoint_id bigint, requester string, first_call timestamp_ntz,
    last_call timestamp_ntz, calls bigint"""
_CALLER_KEY = ["endpoint_id", "requester"]
_SESSION_KEY = ["last_minute", *_CALLER_KEY, "first_call"]
_COUNT_INPUT_COLUMNS = (
    "request_id",
    "endpoint_id",
    "request_time",
    "logged_at",
    "input_tokens",
    "output_tokens",
)
_ALERT_EXCLUDED_COLUMNS = ("logged_at", "input_tokens", "output_tokens")


def build_minute_counts_job(
    calls: DataFrame, folder: str, allowed_delay: timedelta = ALLOWED_DELAY
) -> StreamJob:
    """Build a job that aggregates calls and tokens into ``calls_per_minute`` and routes late calls to ``late_calls``.

    The log may arrive in any order, and no call is ever dropped. A duplicate has the same ``logged_at`` as its
    original, so deduplication only checks the stored ids of earlier batches with overlapping log minutes.
    For a log that arrives roughly in order, these are only the last few. Ids outside the current batch's id
    range are skipped at scan time.
    """
    spark = calls.sparkSession
    counts_table = KeyedTable(
        spark,
        f"{folder}/calls_per_minute",
        _MINUTE_COUNTS_SCHEMA,
        ["minute", "endpoint_id"],
    )
    late_calls_table = Table(spark, f"{folder}/late_calls", calls.schema)
    seen_table = Table(spark, f"{folder}/seen_requests", "request_id bigint")
    is_late = col("logged_at") > col("request_time") + interval(allowed_delay)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            _deduplicate_requests(batch_df, is_late), eager=False
        ) as requests_df:
            bounds = _get_request_bounds(requests_df, counted=~is_late)
            start = bounds.first_logged or 0
            end = bounds.last_logged or 0
            seen_df = seen_table.read_loads(
                [
                    load
                    for load in seen_table.loads()
                    if _is_overlapping_load(load.label, label, start, end)
                ]
            )
            seen_in_range_df = seen_df.filter(
                col("request_id").between(bounds.first_id, bounds.last_id)
            )
            totals_df = counts_table.read().filter(
                col("minute").between(bounds.first_counted, bounds.last_counted)
            )
            # Cache the duplicate ids rather than the new calls to avoid a second copy of the batch.
            with cached(
                requests_df.select("request_id").join(
                    seen_in_range_df, "request_id", "left_semi"
                ),
                eager=False,
            ) as duplicates_df:
                new_calls_df = requests_df.join(
                    duplicates_df, "request_id", "left_anti"
                ).select(batch_df.columns)
                seen_table.append(
                    new_calls_df.select("request_id"), f"{label}.{start}.{end}"
                )
                late_calls_table.append(new_calls_df.filter(is_late), label)
                counts_table.upsert(
                    _compute_updated_minute_totals(
                        new_calls_df.filter(~is_late), totals_df
                    ),
                    label,
                )

    return StreamJob(
        calls, folder, counts_table, write_batch, [seen_table, late_calls_table]
    )


def blocked_call_alerts(
    calls: DataFrame,
    endpoints_df: DataFrame,
    folder: str,
    policy: ModelApprovalPolicy = DEFAULT_POLICY,
    gap: timedelta = SESSION_GAP,
    least_calls: int = 3,
) -> StreamJob:
    """Build a job that maintains ``blocked_call_alerts``, one row per session of a user's calls to a blocked model.

    A session ends after inactivity longer than ``gap``. Spark's session windows would either drop late calls or
    emit every session in every batch. Instead, all sessions are stored in ``call_spells``, and each batch merges
    its calls into the same callers' sessions that are recent enough to be affected, which may combine two sessions.
    """
    spark = calls.sparkSession
    sessions_table = KeyedTable(
        spark, f"{folder}/call_spells", _SESSIONS_SCHEMA, _SESSION_KEY
    )
    alerts_table = KeyedTable(
        spark, f"{folder}/blocked_call_alerts", _SESSIONS_SCHEMA, _SESSION_KEY
    )
    blocked_df = endpoints_df.filter(policy.is_unapproved()).select("endpoint_id")
    candidates_df = prefilter_by_keys(calls, blocked_df, "endpoint_id").select(
        "request_id", *_CALLER_KEY, "request_time"
    )
    deduplicated_df = pre_deduplicate(candidates_df).dropDuplicates(["request_id"])

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(_preaggregate_calls(batch_df, gap)) as bursts:
            cutoff_minute = bursts.agg(
                minute_number(F.min("first_call") - interval(gap))
            ).first()[0]
            callers_df = bursts.select(struct(*_CALLER_KEY).alias("caller")).distinct()
            recent_df = sessions_table.read().filter(
                col("last_minute") >= cutoff_minute
            )
            caller_sessions_df = recent_df.join(
                callers_df, struct(*_CALLER_KEY) == col("caller"), "left_semi"
            )
            # The prefilter is a no-op if the blocklist is too large to broadcast. There are far fewer bursts than calls.
            blocked_bursts_df = lookup_join(
                bursts, blocked_df, "endpoint_id", "left_semi", spread_by="first_call"
            )
            changes_df = sessions_table.upsert(
                _merge(blocked_bursts_df, caller_sessions_df, gap), label
            )
        alerts_table.upsert(changes_df.filter(col("calls") >= least_calls), label)

    return StreamJob(
        deduplicated_df, folder, alerts_table, write_batch, [sessions_table]
    )


def stream_calls_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_delay: timedelta = ALLOWED_DELAY,
    output: str | None = None,
) -> DataFrame:
    """Stream the call log into a table of calls and tokens per endpoint and minute, excluding late calls."""
    folder = resolve_output_folder(spark, output)
    source = create_table_source(spark, data_dir, "endpoint_calls", folder)
    return backfill(
        build_minute_counts_job(source.stream(), folder, allowed_delay), source
    ).drop("minute")


def stream_blocked_call_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: ModelApprovalPolicy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Stream the call log into a table of alerts, one per session of calls to a blocked model."""
    folder = resolve_output_folder(spark, output)
    source = create_table_source(
        spark, data_dir, "endpoint_calls", folder, without=_ALERT_EXCLUDED_COLUMNS
    )
    endpoints_df = read_table(spark, data_dir, "serving_endpoints")
    return backfill(
        blocked_call_alerts(source.stream(), endpoints_df, folder, policy), source
    ).drop("last_minute")


def _deduplicate_requests(calls: DataFrame, is_late: Column) -> DataFrame:
    """Deduplicate calls by ``request_id``, adding the earliest and latest log time for each id.

    Only late calls are stored in full, so columns not needed for counting are set to null for all other calls.
    """
    unused_columns = calls.drop(*_COUNT_INPUT_COLUMNS).columns
    return (
        calls.withColumns({name: when(is_late, col(name)) for name in unused_columns})
        .groupBy("request_id")
        .agg(
            first(struct(calls.drop("request_id").columns)).alias("call"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
        .select("request_id", "call.*", "first_logged", "last_logged")
    )


def _get_request_bounds(requests_df: DataFrame, counted: Column) -> Row:
    """Return the min and max id and log minute of all requests, and request minute of those matching ``counted``."""
    counted_time = when(counted, col("request_time"))
    return requests_df.agg(
        F.min("request_id").alias("first_id"),
        F.max("request_id").alias("last_id"),
        minute_number(F.min("first_logged")).alias("first_logged"),
        minute_number(F.max("last_logged")).alias("last_logged"),
        minute_number(F.min(counted_time)).alias("first_counted"),
        minute_number(F.max(counted_time)).alias("last_counted"),
    ).first()


def _is_overlapping_load(
    stored_label: str, label: str, start_minute: int, end_minute: int
) -> bool:
    """Return whether a load labelled ``BATCH.START.END`` is from another batch and overlaps the log minute range."""
    batch_label, stored_start, stored_end = stored_label.split(".")
    return (
        batch_label != label
        and int(stored_start) <= end_minute
        and start_minute <= int(stored_end)
    )


def _compute_updated_minute_totals(calls: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the calls to the stored per-minute totals in their time range and return only the updated rows."""
    request_time = col("request_time")
    increments_df = calls.select(
        minute_number(request_time).alias("minute"),
        "endpoint_id",
        request_time.alias("minute_start"),
        lit(1).alias("calls"),
        call_tokens().alias("tokens"),
        lit(True).alias("raised"),
    )
    return (
        union_all([increments_df, totals_df])
        .groupBy("minute", "endpoint_id")
        .agg(
            minute_start(F.min("minute_start")).alias("minute_start"),
            F.sum("calls").alias("calls"),
            F.sum("tokens").alias("tokens"),
            bool_or("raised").alias("raised"),
        )
        .filter("raised")
        .drop("raised")
    )


def _preaggregate_calls(calls: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate calls into bursts: one row per caller and time bucket of length ``gap``.

    A caller's calls in one bucket always share a session, and even the busiest caller is reduced to few rows.
    """
    time_bucket = floor(
        epoch_micros(col("request_time")) / (gap // timedelta(microseconds=1))
    )
    return (
        calls.groupBy(*_CALLER_KEY, time_bucket.alias("slot"))
        .agg(
            F.min("request_time").alias("first_call"),
            F.max("request_time").alias("last_call"),
            count("*").alias("calls"),
        )
        .drop("slot")
    )


def _merge(bursts: DataFrame, stored: DataFrame, gap: timedelta) -> DataFrame:
    """Return upserts for sessions that gain a burst, and tombstones for the stored sessions they supersede."""
    caller_window = Window.partitionBy(*_CALLER_KEY).orderBy("first_call")
    previous_end = F.max("last_call").over(
        caller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stored = col("last_minute").isNotNull()
    session_window = Window.partitionBy(*_CALLER_KEY, "spell")
    start = F.min("first_call").over(session_window)
    end = F.max("last_call").over(session_window)
    sessionized_df = (
        union_all([bursts, stored])
        .withColumn(
            "starts",
            previous_end.isNull() | (col("first_call") > previous_end + interval(gap)),
        )
        .withColumn("spell", count_if("starts").over(caller_window))
        .withColumns(
            {
                "grows": bool_or(~is_stored).over(session_window),
                "whole": _build_session_struct(
                    start, end, F.sum("calls").over(session_window), deleted=False
                ),
            }
        )
    )
    # Emit each merged session from its first row. Delete a stored row unless the merged session has the same key.
    tombstone = _build_session_struct(
        col("first_call"), col("last_call"), col("calls"), deleted=True
    )
    merged = col("whole")
    key_changed = (tombstone["first_call"] != merged["first_call"]) | (
        tombstone["last_minute"] != merged["last_minute"]
    )
    changes = array(
        when(col("starts"), merged), when(is_stored & key_changed, tombstone)
    )
    return sessionized_df.filter("grows").select(
        *_CALLER_KEY, inline(array_compact(changes))
    )


def _build_session_struct(
    first_call: Column, last_call: Column, calls: Column, deleted: bool
) -> Column:
    return struct(
        minute_number(last_call).alias("last_minute"),
        first_call.alias("first_call"),
        last_call.alias("last_call"),
        calls.alias("calls"),
        lit(deleted).alias(KeyedTable.DELETED),
    )
