-- Label-filtered stays, numeric features median-filled as DOUBLE, NULL categories as 'Unknown'.
SELECT * FROM {{preprocessed}} AS p
