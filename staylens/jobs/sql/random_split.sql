-- Exact unstratified 70/30 split: the first ceil(0.3 n) stays in md5('42:<id>') order are 'val'.
WITH p AS (
    SELECT icustay_id, los_hours,
           row_number() OVER (ORDER BY md5('42:' || CAST(icustay_id AS VARCHAR)), icustay_id) - 1 AS pos
    FROM {{preprocessed}} AS x
)
SELECT icustay_id, los_hours AS label,
       CASE WHEN pos < (SELECT ceil(0.3 * COUNT(*)) FROM p) THEN 'val' ELSE 'train' END AS split
FROM p
