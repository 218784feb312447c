"""Streams resume from their checkpoint and end equal to the batch results.

The input files are the test tables cut into several files; no row is
changed.  The first run sees only some files, the second run resumes with
the same checkpoint after the rest have arrived.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from staylens.jobs import features
from staylens.streaming import summaries as st
from support import TABLES

PIECES = 4


def split_copy(src_dir: str, dst_dir: str, name: str, pieces: int) -> list[str]:
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        part = table.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, part))
    return paths


@pytest.fixture()
def staged(data_root):
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    data = os.path.join(work, "tables")
    os.makedirs(data)
    for name in TABLES:
        if name not in ("chartevents", "labevents"):
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    pending = split_copy(src, data, "chartevents", PIECES) + split_copy(src, data, "labevents", PIECES)
    return src, data, work, pending


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def land(pending, which):
    for path, part in pending:
        if int(os.path.basename(path)[len("part-"):-len(".parquet")]) in which:
            pq.write_table(part, path)


def test_vitals_stream_resumes_without_loss_or_double_count(spark, staged):
    src, data, work, pending = staged
    land(pending, {0, 1})
    target, ckpt = os.path.join(work, "vitals"), os.path.join(work, "ckpt")
    st.first_day_summary_stream(spark, data, target, ckpt, kind="vitals", max_files_per_trigger=1)
    land(pending, {2, 3})
    table = st.first_day_summary_stream(spark, data, target, ckpt, kind="vitals", max_files_per_trigger=1)
    expected = features.first_day_vitals_summary(spark, src)
    assert rows(table.current().select(*expected.columns)) == rows(expected)


def test_upsert_stream_ends_equal_to_batch_features(spark, staged):
    src, data, work, pending = staged
    land(pending, {0})
    args = (os.path.join(work, "t"), os.path.join(work, "s"), os.path.join(work, "c"))
    st.stay_features_upsert_stream(spark, data, *args, max_files_per_trigger=1)
    land(pending, {1, 2, 3})
    table = st.stay_features_upsert_stream(spark, data, *args, max_files_per_trigger=1)
    current = table.current()
    expected = features.stay_features(spark, src)
    assert current.count() == current.select("icustay_id").distinct().count()
    assert rows(current.select(*expected.columns)) == rows(expected)


def hourly_vitals_brute_force(src_dir: str) -> list[tuple]:
    """Hourly vital statistics computed directly with pandas from the source table."""
    from staylens.plans import preset

    ev = pq.read_table(os.path.join(src_dir, "chartevents.parquet")).to_pandas()
    ev = ev[ev["icustay_id"].notna() & ev["valuenum"].notna()].drop_duplicates("row_id")
    group_of = {item: name for name, ids in preset.VITAL_GROUPS.items() for item in ids}
    ev = ev.assign(vital=ev["itemid"].map(group_of)).dropna(subset=["vital"])
    ev = ev.assign(icustay_id=ev["icustay_id"].astype("int64"), window_start=ev["charttime"].dt.floor("h"))
    out = ev.groupby(["icustay_id", "vital", "window_start"])["valuenum"].agg(["count", "mean", "min", "max"])
    return sorted(
        ((int(k[0]), k[1], k[2].to_pydatetime(), int(r["count"]), round(float(r["mean"]), 9),
          round(float(r["min"]), 9), round(float(r["max"]), 9)) for k, r in out.iterrows()),
        key=repr,
    )


def test_hourly_vitals_stream_resumes_and_ignores_redelivered_rows(spark, staged):
    src, data, work, pending = staged
    land(pending, {0, 1})
    target, ckpt = os.path.join(work, "hourly"), os.path.join(work, "hourly-ckpt")
    st.hourly_vitals_stream(spark, data, target, ckpt, max_files_per_trigger=1)
    land(pending, {2, 3})
    # A file delivered a second time under a new name: same row ids, counted once.
    path, part = next((p, t) for p, t in pending if "chartevents" in p and p.endswith("part-001.parquet"))
    pq.write_table(part, path.replace("part-001", "part-101"))
    table = st.hourly_vitals_stream(spark, data, target, ckpt, max_files_per_trigger=1)
    got = table.current().select(
        "icustay_id", "vital", "window_start", "readings", "avg_value", "min_value", "max_value"
    )
    assert rows(got) == hourly_vitals_brute_force(src)


def test_compacted_table_keeps_the_current_rows(spark, staged):
    src, data, work, pending = staged
    land(pending, {0, 1, 2, 3})
    target, ckpt = os.path.join(work, "labs"), os.path.join(work, "labs-ckpt")
    table = st.first_day_summary_stream(spark, data, target, ckpt, kind="labs", max_files_per_trigger=1)
    before = rows(table.current())
    compacted = table.compact(os.path.join(work, "labs-compacted"))
    assert rows(compacted.current()) == before
    log = spark.read.parquet(compacted.path)
    assert log.count() == log.select("hadm_id").distinct().count()


def test_large_anchor_path_gives_the_same_summary(spark, staged):
    src, data, work, pending = staged
    land(pending, {0, 1})
    target, ckpt = os.path.join(work, "labs-shuffled"), os.path.join(work, "labs-shuffled-ckpt")
    # broadcast_max_rows=0 forces the shuffle join with the static table.
    st.first_day_summary_stream(spark, data, target, ckpt, kind="labs", max_files_per_trigger=1, broadcast_max_rows=0)
    land(pending, {2, 3})
    table = st.first_day_summary_stream(spark, data, target, ckpt, kind="labs", max_files_per_trigger=1,
                                        broadcast_max_rows=0)
    expected = features.first_day_lab_summary(spark, src)
    assert rows(table.current().select(*expected.columns)) == rows(expected)
