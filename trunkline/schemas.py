"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS = {
    "customers": """
        customer_id string, first_name string, last_name string, age int, gender string, state string,
        city string, credit_score int, registration_date date""",
    "accounts": """
        account_id string, customer_id string, plan_type string, monthly_charge decimal(19,2),
        contract_type string, paperless_billing boolean, payment_method string, autopay_enabled boolean,
        tenure_months int, total_charges decimal(20,2), device_protection boolean, tech_support boolean,
        family_plan boolean, num_lines int""",
    "usage_data": """
        usage_id string, customer_id string, usage_month string, voice_minutes int, sms_count int,
        data_usage_gb decimal(14,2), roaming_charges decimal(14,2), overage_charges decimal(14,2),
        international_calls int, peak_usage_hours int""",
    "support_tickets": """
        ticket_id string, customer_id string, ticket_type string, priority string, status string,
        created_date date, resolved_date date, resolution_time_days int, satisfaction_score int,
        escalated boolean""",
    "billing_payments": """
        payment_id string, customer_id string, payment_date date, amount decimal(19,2),
        payment_status string, late_payment boolean, days_late int, payment_method string""",
    "network_quality": """
        quality_id string, customer_id string, measurement_date date, avg_download_speed_mbps decimal(19,2),
        avg_upload_speed_mbps decimal(18,2), signal_strength decimal(18,2), call_drop_rate decimal(14,2),
        network_availability decimal(15,2), latency_ms decimal(19,2), tower_distance_km decimal(18,2)""",
    "churn_labels": """
        customer_id string, account_id string, churned int, churn_date date, churn_reason string""",
    "bucket_objects": """
        file_key string, bucket string, size_bytes bigint, last_modified timestamp_ntz, body string""",
    "job_events": """
        event_id bigint, job_name string, event_type string, event_time timestamp_ntz, status string,
        file_key string, transcript_uri string, completion_time timestamp_ntz, failure_reason string,
        error string""",
    "raw_transcriptions": """
        job_name string, file_key string, file_name string, transcript_text string, transcript_json string,
        transcription_timestamp timestamp_ntz, ingestion_timestamp timestamp_ntz, sentiment_label string""",
    "serving_endpoints": """
        endpoint_id bigint, workspace_id bigint, name string,
        ai_gateway struct<
            rate_limits: array<struct<key: string, renewal_period: string, calls: bigint>>,
            usage_tracking: boolean, inference_table: string, guardrails: array<string>>,
        api_error string""",
    "endpoint_calls": """
        request_id bigint, endpoint_id bigint, requester string, request_time timestamp_ntz,
        logged_at timestamp_ntz, input_tokens int, output_tokens int""",
    "live_results": """
        result_id bigint, call_id bigint, segment_no bigint, revision int, is_final boolean, speaker_label string,
        start_seconds double, end_seconds double, text string, emitted_at timestamp_ntz""",
    "service_replies": """
        file_key string, request_type string, request_no bigint, status string, transcript_uri string,
        failure_reason string""",
}

# The table to which every ingest run appends its transcripts.
LEDGER_TABLE = "raw_transcriptions"

CUSTOMER_TABLES = (
    "customers",
    "accounts",
    "usage_data",
    "support_tickets",
    "billing_payments",
    "network_quality",
    "churn_labels",
)
