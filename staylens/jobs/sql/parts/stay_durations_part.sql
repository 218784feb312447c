-- Closed ICU stays with their length in hours (2 decimals, halves away from zero).
WITH s AS (
    SELECT *,
           CASE WHEN epoch_us(outtime) - epoch_us(intime) < 0
                THEN -((epoch_us(intime) - epoch_us(outtime)) // 1000000)
                ELSE (epoch_us(outtime) - epoch_us(intime)) // 1000000 END AS secs
    FROM icustays WHERE outtime IS NOT NULL
)
SELECT icustay_id, subject_id, hadm_id, intime, outtime,
       CAST(CASE WHEN secs < 0 THEN -((-secs + 18) // 36) ELSE (secs + 18) // 36 END AS DOUBLE) / 100.0 AS los_hours
FROM s
