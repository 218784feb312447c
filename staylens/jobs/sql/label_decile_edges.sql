-- Exact label decile edges with repeated edges merged.
SELECT * FROM {{decile_edges}} AS e
