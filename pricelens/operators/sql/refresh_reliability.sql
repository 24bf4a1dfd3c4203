SELECT t.task_id, t.attempts, t.failures, t.retried_runs, t.never_started, m.median_seconds
FROM (
  SELECT task_id,
         CAST(count(*) FILTER (WHERE try_number >= 1) AS BIGINT) AS attempts,
         CAST(count(*) FILTER (WHERE state = 'failed') AS BIGINT) AS failures,
         CAST(count(DISTINCT run_id) FILTER (WHERE try_number = 2) AS BIGINT) AS retried_runs,
         CAST(count(*) FILTER (WHERE state = 'upstream_failed') AS BIGINT) AS never_started
  FROM task_runs GROUP BY task_id
) t LEFT JOIN (
  SELECT task_id, CAST(quantile_cont(epoch_us(ended_at) - epoch_us(started_at), 0.5) / 1000000.0 AS DOUBLE) AS median_seconds
  FROM task_runs WHERE state = 'success' AND started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY task_id
) m USING (task_id)
