-- Preprocessed stays with their label bin: the number of interior edges strictly below the label.
WITH e AS (SELECT * FROM {{decile_edges}} AS x),
inner_edges AS (SELECT edge FROM e WHERE edge_index > 0 AND edge_index < (SELECT MAX(edge_index) FROM e))
SELECT p.*, CAST((SELECT COUNT(*) FROM inner_edges i WHERE i.edge < p.los_hours) AS INTEGER) AS bin
FROM {{preprocessed}} AS p
