-- Predictions of the fixed example network for every prepared stay.
SELECT * FROM {{fixed_scores}} AS s
