-- Per calendar date of charttime: rows with a storetime, rows stored over an hour late,
-- the largest delay and rows stored before they were taken (one row per row_id).
WITH r AS (
    SELECT DISTINCT row_id, charttime, storetime FROM chartevents WHERE storetime IS NOT NULL
), d AS (
    SELECT CAST(charttime AS DATE) AS chart_date,
           CASE WHEN epoch_us(storetime) - epoch_us(charttime) < 0
                THEN -((epoch_us(charttime) - epoch_us(storetime)) // 1000000)
                ELSE (epoch_us(storetime) - epoch_us(charttime)) // 1000000 END AS delay
    FROM r
)
SELECT chart_date, COUNT(*) AS row_count,
       CAST(SUM(CASE WHEN delay > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       MAX(delay) AS max_delay_seconds,
       CAST(SUM(CASE WHEN delay < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_rows
FROM d GROUP BY chart_date
