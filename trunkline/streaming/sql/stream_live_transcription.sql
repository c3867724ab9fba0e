SELECT call_id, segment_no, is_final, speaker_label, start_seconds, end_seconds, text
FROM live_results
QUALIFY row_number() OVER (
    PARTITION BY call_id, segment_no ORDER BY is_final DESC, revision DESC, emitted_at DESC, result_id DESC
) = 1
