-- Binned stays with split: the first `quota` stays of each bin in md5('42:<id>') order are 'val'.
WITH b AS (
    SELECT x.*, row_number() OVER (PARTITION BY bin ORDER BY md5('42:' || CAST(icustay_id AS VARCHAR)), icustay_id) - 1 AS pos
    FROM {{binned}} AS x
)
SELECT b.* EXCLUDE (pos), CASE WHEN b.pos < q.quota THEN 'val' ELSE 'train' END AS split
FROM b JOIN {{quotas}} AS q ON b.bin = q.bin
