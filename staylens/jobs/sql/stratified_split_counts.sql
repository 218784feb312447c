-- Per label bin: stays, exact validation quota, training rows and label range.
SELECT q.bin, q.n_b AS stays, q.quota AS val_stays, q.n_b - q.quota AS train_stays,
       m.min_los_hours, m.max_los_hours
FROM {{quotas}} AS q
JOIN (SELECT bin, MIN(los_hours) AS min_los_hours, MAX(los_hours) AS max_los_hours FROM {{binned}} AS b GROUP BY bin) m
  ON q.bin = m.bin
