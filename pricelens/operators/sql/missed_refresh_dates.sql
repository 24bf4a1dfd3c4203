, days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS logical_date FROM raw_listings)
SELECT d.logical_date,
       EXISTS (SELECT 1 FROM task_runs r WHERE r.logical_date = d.logical_date) AS has_run,
       (SELECT state FROM task_runs r WHERE r.logical_date = d.logical_date AND r.task_id = 'transform'
        ORDER BY r.started_at IS NOT NULL DESC, r.started_at DESC, r.try_number DESC LIMIT 1) AS last_transform_state
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM task_runs r WHERE r.logical_date = d.logical_date AND r.task_id = 'transform' AND r.state = 'success')
