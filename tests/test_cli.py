"""The command line, run in-process against the test session."""

import pytest

from larder.__main__ import main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_ingredients_by_grade" in names and "silver_refresh_run" in names and "table" not in names


def test_query_writes_a_new_result_and_never_overwrites(spark, data_dir, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["query", "table_summary", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(683, 25)]
    with pytest.raises(Exception):
        main(["query", "table_summary", "--tables", f"{data_dir}/sf0.001", "--out", out])


def test_run_builds_gold_from_files(spark, data_dir, tmp_path, root, capsys):
    files = spark.read.parquet(f"{data_dir}/sf0.01/export_files.parquet").collect()
    for f in files:
        (tmp_path / f.file_name).write_text(f.body, encoding="utf-8")
    assert main(["run", "--root", root, "--exports", str(tmp_path), "--incremental"]) == 0
    assert "gold_top_ingredients_by_grade" in capsys.readouterr().out
