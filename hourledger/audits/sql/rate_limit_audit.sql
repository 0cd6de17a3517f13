-- uses: logged_calls
SELECT call_id, run_id, count(*) OVER last_second AS calls_in_second,
       count(*) OVER last_second > 5 AS over_limit,
       (epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER in_turn) // 1000 AS gap_ms,
       http_status IS NOT DISTINCT FROM 429 AS throttled
FROM logged_calls
WINDOW last_second AS (PARTITION BY run_id ORDER BY epoch_us(sent_at)
                       RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW),
       in_turn AS (PARTITION BY run_id ORDER BY sent_at, call_id)
