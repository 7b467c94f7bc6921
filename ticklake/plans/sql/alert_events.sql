WITH failed_slots AS (
    SELECT job_name, scheduled_timestamp FROM job_runs
    EXCEPT
    SELECT job_name, scheduled_timestamp FROM job_runs WHERE outcome = 'success'
), counted AS (
    SELECT 'rate_fallback' AS alert_type, 'usd_brl' AS subject,
        strftime(epoch_ms(fetched_timestamp), '%Y-%m-%d') AS detail, count(*) AS event_count,
        'The %s series fetched on %s was unusable %d time(s), forcing the default rate.' AS wording
    FROM fx_responses JOIN {{fx_fetch_status}} USING (fetch_id)
    WHERE is_fallback
    GROUP BY ALL
    UNION ALL
    SELECT 'default_rate', symbol, trade_date, count(*),
        '%s on %s has %d trade(s) converted at the default rate.'
    FROM silver_trades
    WHERE usd_brl IS NOT NULL AND exchange_date IS NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'job_failed', job_name, strftime(epoch_ms(scheduled_timestamp), '%Y-%m-%d'), count(*),
        'The %s job failed every attempt on %s in %d scheduled run(s).'
    FROM failed_slots
    GROUP BY ALL
    UNION ALL
    SELECT 'check_failed', source_table, check_name, violations,
        '%s fails the %s check in %d row(s).'
    FROM {{silver_quality_gate}}
    WHERE NOT passed
)
SELECT * EXCLUDE (wording), printf(wording, subject, detail, event_count) AS message FROM counted
