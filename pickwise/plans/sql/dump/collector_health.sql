WITH judged AS (
    SELECT collector, reason,
        CASE WHEN reason IS NULL THEN (epoch_us(landed_at) - created_millis::HUGEINT * 1000) / 1e6 END AS delay,
        row_number() OVER (PARTITION BY reason, match_id ORDER BY landed_at, line_id) AS arrival
    FROM {{parsed_lines}}
)
SELECT collector, count(*) AS lines, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND arrival > 1) AS repeated,
    count(*) FILTER (delay > 86400) AS late, avg(delay) AS mean_delay
FROM judged
GROUP BY collector
