-- uses: logged_calls
SELECT run_id, window_start, count(*) AS calls, count(*) FILTER (NOT written) AS failed_calls,
       count(*) FILTER (http_status = 429) AS throttled_calls,
       coalesce(sum(len(record_keys)) FILTER (NOT written), 0)::BIGINT AS records_failed,
       max(latency_ms) AS max_latency_ms, failed_calls * 10 > calls AS alert
FROM (
    SELECT *, unnest([time_bucket(INTERVAL 30 SECOND, sent_at),
                      time_bucket(INTERVAL 30 SECOND, sent_at) - INTERVAL 30 SECOND])
                  AS window_start
    FROM logged_calls
)
GROUP BY run_id, window_start
