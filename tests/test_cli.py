"""The command line runs a job and a replication pass."""

from __future__ import annotations

import pytest

from freightsync.__main__ import main


def test_job_writes_its_result(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    main(["job", "credit_invoice_batch", "--sources", f"{data_dir}/sf0.001", "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 10


def test_replicate_runs_the_chosen_groups(spark, data_dir, tmp_path, capsys):
    replica = tmp_path / "replica"
    args = ["replicate", "--sources", f"{data_dir}/sf0.001", "--replica", str(replica), "--batch-size", "5"]
    main(args + ["--loads", "customs_privilege,credit_invoice"])
    printed = capsys.readouterr().out
    assert "CustomPrivilege_AE_SE_Table" in printed and "CreditInvoice_Detail_Table" in printed
    assert "JobMaster_SealCostAmt_Table" not in printed
    with pytest.raises(SystemExit):
        main(args + ["--loads", "no_such_load"])
