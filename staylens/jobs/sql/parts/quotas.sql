-- Validation quota per bin: floor(0.3 n_b), plus one for the bins with the largest
-- fractional parts (ties to the lower bin) until ceil(0.3 n) rows are taken.
WITH b AS (SELECT bin, COUNT(*) AS n_b FROM {{binned}} AS x GROUP BY bin),
s AS (SELECT bin, n_b, 0.3 * n_b AS share, floor(0.3 * n_b) AS fl FROM b),
t AS (SELECT CAST(ceil(0.3 * SUM(n_b)) AS BIGINT) - CAST(SUM(fl) AS BIGINT) AS rest FROM s),
r AS (SELECT bin, n_b, fl, row_number() OVER (ORDER BY share - fl DESC, bin) AS rk FROM s)
SELECT bin, n_b, CAST(fl AS BIGINT) + CASE WHEN rk <= (SELECT rest FROM t) THEN 1 ELSE 0 END AS quota FROM r
