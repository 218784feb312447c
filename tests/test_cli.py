"""The command-line runner lists the jobs and writes a job's result."""

import os
import tempfile

from staylens.__main__ import available_jobs, main


def test_lists_jobs_but_not_helpers(capsys):
    jobs = available_jobs()
    assert {"stay_features", "preprocess_stays", "regressor_fit", "hourly_vitals_stream"} <= set(jobs)
    assert not {"build_stay_features", "preprocessed", "temporal_fit_apply", "training_set"} & set(jobs)
    main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert listed == sorted(jobs)


def test_runs_a_job_to_parquet(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "stay_durations")
    main(["stay_durations", base, out])
    written = spark.read.parquet(out)
    expected = available_jobs()["stay_durations"](spark, base)
    assert written.columns == expected.columns
    assert sorted(written.collect()) == sorted(expected.collect())
