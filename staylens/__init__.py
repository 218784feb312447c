"""staylens: Spark-native length-of-stay feature engineering and modelling.

The package turns the raw tables of an intensive-care warehouse (patients,
admissions, ICU stays, billed diagnoses, lab results and bedside charted
measurements) into one feature row per closed ICU stay, prepares those rows
for training (label filter, imputation, one-hot encoding, exact stratified
splits, mini-batches) and fits, validates and scores a fully connected
regression network with data-parallel Spark jobs.

Subpackages:

* ``sources``   - declared table schemas, readers, Parquet cache and ingest
* ``functions`` - column expressions (durations, code parsing, losses)
* ``operators`` - reusable DataFrame operators (interval join, pooled item
  means, exact quantiles, hash ranking, quotas, one-hot encoding)
* ``plans``     - the feature builders and training-set preparation
* ``model``     - the regression network, its fitting loop and scoring
* ``streaming`` - Structured Streaming versions of the first-day summaries
* ``jobs``      - one ``(spark, base_dir) -> DataFrame`` function per job
"""

__version__ = "0.1.0"
