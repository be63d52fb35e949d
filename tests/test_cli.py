"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from opsledger.__main__ import available_jobs, main


def test_runner_writes_the_result(spark, data_dir, scratch):
    assert {"max_pronic_below", "close_request_stream", "venue_districts"} <= set(available_jobs())
    out = f"{scratch}/out"
    main(["max_pronic_below", str(data_dir / "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["project_id", "estimated_time", "max_value"]
