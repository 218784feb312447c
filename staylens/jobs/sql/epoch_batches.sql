-- Batches of 64 for epochs 1 and 2: training rows in md5('42:<epoch>:<id>') order,
-- validation rows in the fixed md5('42:<id>') order.
WITH s AS (SELECT icustay_id, split FROM {{split}} AS x),
r AS (
    SELECT s.icustay_id, s.split, e.epoch,
           row_number() OVER (
               PARTITION BY s.split, e.epoch
               ORDER BY CASE WHEN s.split = 'train'
                             THEN md5('42:' || CAST(e.epoch AS VARCHAR) || ':' || CAST(s.icustay_id AS VARCHAR))
                             ELSE md5('42:' || CAST(s.icustay_id AS VARCHAR)) END,
                        s.icustay_id) - 1 AS pos
    FROM s CROSS JOIN (VALUES (1), (2)) AS e(epoch)
)
SELECT icustay_id, split, CAST(epoch AS INTEGER) AS epoch, CAST(pos // 64 AS INTEGER) AS batch,
       CAST(pos % 64 AS INTEGER) AS batch_position
FROM r
