"""Readers and writers: round trips, overwrite, input guard and catalog listing."""

from __future__ import annotations

import pytest

from quarry.schemas import PLAY_FIELDS
from quarry.session import run_folder
from quarry.sources import (
    ensure_not_input,
    list_tables,
    read_delimited,
    read_header_csv,
    read_text_lines,
    write_report_csv,
    write_staged_csv,
    write_text_lines,
)


def test_staged_csv_keeps_spaces_empties_quotes_and_newlines(spark):
    rows = [(" lead", "trail ", ""), ('a "q", b', "two\nlines", None), ("NULL", "null", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = f"{run_folder(spark, 'test_csv')}/staged"
    write_staged_csv(df, path)
    back = read_header_csv(spark, path, ["a", "b", "c"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_overwrite_replaces_earlier_output(spark):
    path = f"{run_folder(spark, 'test_overwrite')}/out"
    write_report_csv(spark.createDataFrame([("old", 1)], "k string, n long"), path)
    write_report_csv(spark.createDataFrame([("new", 2)], "k string, n long"), path)
    assert [tuple(r) for r in spark.read.csv(path).collect()] == [("new", "2")]


def test_text_round_trip_single_file(spark):
    path = f"{run_folder(spark, 'test_text')}/lines"
    df = spark.createDataFrame([("hadoop, 2",), ("spark, 1",)], "line string")
    write_text_lines(df, "line", path, single_file=True)
    assert sorted(r.value for r in read_text_lines(spark, path).collect()) == ["hadoop, 2", "spark, 1"]
    assert len([f for f in spark.read.text(path).inputFiles()]) == 1


def test_space_separated_play_log(spark, tmp_path):
    # A made-up play log in the raw space-separated layout.
    path = tmp_path / "plays.txt"
    path.write_text("1000002 42 9\n1000003 7 x\n1000002 43 \n", encoding="utf-8")
    rows = [tuple(r) for r in read_delimited(spark, str(path), PLAY_FIELDS, sep=" ").collect()]
    assert rows == [("1000002", "42", "9"), ("1000003", "7", "x"), ("1000002", "43", None)]
    from quarry.plans.music import distinct_users, read_play_log

    assert distinct_users(read_play_log(spark, str(path))).first().num == 2


def test_refuses_to_overwrite_input():
    with pytest.raises(ValueError):
        ensure_not_input("/data/in/", "/data/in")
    with pytest.raises(ValueError):
        ensure_not_input("/data/in/x", "file:///data/in")
    with pytest.raises(ValueError):
        ensure_not_input("/data", "/data/in/t.parquet")
    ensure_not_input("/data/out", "/data/in")


def test_catalog_lists_tables_not_views(spark):
    location = run_folder(spark, "test_catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS catalog_test LOCATION '{location}'")
    spark.createDataFrame([(1,)], "a int").write.mode("overwrite").saveAsTable("catalog_test.Orders_2016")
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("scratch_view")
    before = spark.catalog.currentDatabase()
    rows = [tuple(r) for r in list_tables(spark, "catalog_test").collect()]
    assert rows == [("catalog_test", "orders_2016", False)]
    assert spark.catalog.currentDatabase() == before


def test_fields_by_position(spark):
    from quarry.operators.projection import select_by_position, split_fields

    lines = spark.createDataFrame([("a,b,,",), ("x",), ("p.q,r",)], "value string")
    got = [tuple(r) for r in split_fields(lines, ["f0", "f1", "f2"]).collect()]
    assert got == [("a", "b", ""), ("x", None, None), ("p.q", "r", None)]
    dotted = [tuple(r) for r in split_fields(lines, ["f0", "f1"], sep=".").collect()]
    assert dotted[2] == ("p", "q,r")
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert [tuple(r) for r in select_by_position(df, [2, 0], ["third", "first"]).collect()] == [(3, 1)]


def test_staged_csv_round_trip_of_random_awkward_text(spark):
    import random

    rnd = random.Random(5)
    alphabet = ['a', 'Z', '7', ' ', ',', '"', '\n', '\r', '\t', '数', 'é', 'NULL', '\\', "'", ';']

    def text():
        if rnd.random() < 0.1:
            return ""
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12)))

    rows = [(text(), text(), None if rnd.random() < 0.1 else text()) for _ in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = f"{run_folder(spark, 'test_csv_random')}/staged"
    write_staged_csv(df.repartition(3), path)
    back = read_header_csv(spark, path, ["a", "b", "c"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_positional_read_of_random_rendered_text(spark):
    import random

    from quarry.sources.files import read_positional_csv

    rnd = random.Random(9)
    alphabet = ['a', ' ', ',', '"', '\n', 'NULL', '数', 'x"y']
    names = ["f0", "f1", "f2", "f3", "f4"]
    rows = [tuple("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in names)
            for _ in range(200)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    path = f"{run_folder(spark, 'test_positional_random')}/text"
    # Quote only fields holding a comma, a quote or a line break; leave empty fields empty.
    df.repartition(3).write.csv(path, header=True, quote='"', escape='"', emptyValue="",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = read_positional_csv(spark, path, names)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
