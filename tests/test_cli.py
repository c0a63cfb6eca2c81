"""The command-line runner."""

from __future__ import annotations

from quarry.__main__ import JOBS, TEXT_JOBS, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted([*JOBS, *TEXT_JOBS]) and "hotel-occupancy" in listed


def test_runs_a_job(spark, sf_tiny, capsys):
    main(["weblog-prefix-share", sf_tiny, "--rows", "3"])
    out = capsys.readouterr().out
    assert "prefix" in out and "pct" in out


def test_writes_the_whole_result(spark, sf_tiny, tmp_path):
    main(["weblog-prefix-share", sf_tiny, "--output", str(tmp_path / "shares")])
    written = spark.read.parquet(str(tmp_path / "shares"))
    assert set(written.collect()) == set(JOBS["weblog-prefix-share"](spark, sf_tiny).collect())


def test_lists_the_tables_of_a_database(spark, capsys):
    main(["list-tables", "default"])
    assert "table_name" in capsys.readouterr().out
