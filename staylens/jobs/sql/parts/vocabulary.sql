-- Observed category levels after the 'Unknown' fill, in column then code-point order,
-- with model-input positions after the 12 numeric features and case-insensitively unique names.
WITH p AS (SELECT * FROM {{preprocessed}} AS x),
lv AS (
    SELECT 0 AS ci, 'ethnicity' AS column_name, ethnicity AS level, COUNT(*) AS row_count FROM p GROUP BY ethnicity
    UNION ALL SELECT 1, 'admission_type', admission_type, COUNT(*) FROM p GROUP BY admission_type
    UNION ALL SELECT 2, 'insurance', insurance, COUNT(*) FROM p GROUP BY insurance
    UNION ALL SELECT 3, 'marital_status', marital_status, COUNT(*) FROM p GROUP BY marital_status
), o AS (
    SELECT *, CAST(row_number() OVER (ORDER BY ci, level) + 11 AS INTEGER) AS feature_index,
           column_name || '_' || level AS base
    FROM lv
), n AS (
    SELECT *, row_number() OVER (PARTITION BY lower(base) ORDER BY feature_index) AS dup FROM o
)
SELECT ci, column_name, level, feature_index,
       CASE WHEN dup = 1 THEN base ELSE base || '__' || CAST(dup AS VARCHAR) END AS indicator_name,
       row_count
FROM n
