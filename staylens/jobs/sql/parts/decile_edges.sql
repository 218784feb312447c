-- Label decile edges over preprocessed stays, equal consecutive edges merged.
WITH q AS (
    SELECT quantile_cont(los_hours, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qs
    FROM {{preprocessed}} AS p
), e AS (
    SELECT i, qs[i] AS edge FROM q, range(1, 12) AS r(i)
), d AS (
    SELECT i, edge, lag(edge) OVER (ORDER BY i) AS prev FROM e
)
SELECT CAST(row_number() OVER (ORDER BY i) - 1 AS INTEGER) AS edge_index, edge
FROM d WHERE prev IS NULL OR edge <> prev
