-- Arrival bursts per topic: split by more than 5 s of silence or at 100 messages.
WITH ordered AS (
    SELECT topic, timestamp,
           row_number() OVER w AS pos,
           lag(timestamp) OVER w AS prev
    FROM feed_messages
    WINDOW w AS (PARTITION BY topic ORDER BY timestamp, partition, "offset")
), runs AS (
    SELECT *, max(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 5000000 THEN pos END)
                  OVER (PARTITION BY topic ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_start
    FROM ordered
), bursts AS (
    SELECT *, sum(CASE WHEN (pos - run_start) % 100 = 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY topic ORDER BY pos ROWS UNBOUNDED PRECEDING) AS burst_no
    FROM runs
)
SELECT topic, CAST(burst_no AS BIGINT) AS burst_no, min(timestamp) AS first_arrival,
       max(timestamp) AS last_arrival, CAST(count(*) AS BIGINT) AS messages
FROM bursts
GROUP BY topic, burst_no
