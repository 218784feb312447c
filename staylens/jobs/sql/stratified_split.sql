-- Exact 70/30 split per label bin, rows chosen by a seeded md5 order.
SELECT icustay_id, bin, split FROM {{split}} AS s
