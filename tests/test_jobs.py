"""Load jobs append what they return to a replica, and go on from its mark."""

from __future__ import annotations

import pytest

from freightsync import jobs
from freightsync.plans import specs
from freightsync.sources.stores import ReplicaStore

GROUPS = {
    "job_master": (jobs.job_master_batch, specs.JOB_MASTER),
    "air_export": (jobs.air_export_awb_batch, specs.AIR_EXPORT_AWB),
    "sea_export": (jobs.sea_export_bl_batch, specs.SEA_EXPORT_BL),
    "customs_privilege": (jobs.customs_privilege_batch, specs.CUSTOMS_PRIVILEGE),
    "credit_invoice": (jobs.credit_invoice_batch, specs.CREDIT_INVOICE),
}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("group", GROUPS)
def test_batches_reach_the_target_and_the_next_call_loads_the_next_batch(spark, data_dir, tmp_path, group):
    batch, spec = GROUPS[group]
    source, replica = f"{data_dir}/sf0.001", str(tmp_path / "replica")
    first = rows(batch(spark, source, replica_dir=replica))
    second = rows(batch(spark, source, replica_dir=replica))
    assert first and second and not set(first) & set(second)
    store = ReplicaStore(spark, replica)
    assert rows(store.read(spec.target)) == sorted(first + second)
    if spec.detail is not None:
        assert store.read(spec.detail.target).count() > 0


def test_a_second_drain_adds_nothing_and_lines_come_with_their_headers(spark, data_dir, tmp_path):
    source, replica = f"{data_dir}/sf0.001", str(tmp_path / "replica")
    whole = jobs.sea_export_drain(spark, source).drop("run")
    jobs.sea_export_bl_batch(spark, source, replica_dir=replica)
    assert jobs.sea_export_drain(spark, source, replica_dir=replica).count() > 0
    assert jobs.sea_export_drain(spark, source, replica_dir=replica).count() == 0
    store = ReplicaStore(spark, replica)
    assert rows(store.read(specs.SEA_EXPORT_BL.target)) == rows(whole)
    assert store.read(specs.SEA_EXPORT_CARGO.target).count() > 0


def test_job_master_drain_goes_on_like_single_batches(spark, data_dir, tmp_path):
    source, replica = f"{data_dir}/sf0.001", str(tmp_path / "replica")
    for _ in range(2):
        jobs.job_master_batch(spark, source, replica_dir=replica)
    jobs.job_master_drain(spark, source, replica_dir=replica)
    expected = rows(jobs.job_master_drain(spark, source).drop("run"))
    assert rows(ReplicaStore(spark, replica).read(specs.JOB_MASTER.target)) == expected
