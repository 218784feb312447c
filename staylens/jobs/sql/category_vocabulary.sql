-- Every observed category level with its position among model inputs and indicator name.
SELECT column_name, level, feature_index, indicator_name, row_count FROM {{vocabulary}} AS v
