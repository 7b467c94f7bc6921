SELECT job_name, strftime(epoch_ms(scheduled_timestamp), '%Y-%m-%d') AS run_date,
    count(*) AS attempt_count, count(*) FILTER (outcome <> 'success') AS failed_count,
    count(*) - count(end_timestamp) AS unfinished_count,
    coalesce(sum(end_timestamp - start_timestamp), 0) / 1000 AS duration_seconds,
    coalesce(sum(rows_read), 0)::BIGINT AS rows_read,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
    coalesce(sum(bytes_written), 0)::BIGINT AS bytes_written,
    duration_seconds / 3600 * 0.40 AS estimated_cost
FROM job_runs
GROUP BY job_name, run_date
