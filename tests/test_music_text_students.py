"""Music, word-count and roster jobs on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregates import int_mean, register_int_mean
from quarry.plans import music, students, text
from quarry.sources.files import table_path


def plays(spark, rows):
    return spark.createDataFrame(rows, "user_id string, song_id string, num string")


def test_text_and_numeric_orders_differ(spark):
    df = plays(spark, [("1000002", "s1", "9"), ("1000002", "s2", "100"), ("1000002", "s3", ""),
                       ("1000002", "s4", "007"), ("1000002", "s5", "x"), ("9", "s9", "999")])
    text_order = [r.num for r in music.top_songs(df, k=10).collect()]
    assert text_order == ["x", "9", "100", "007", ""]
    numeric = [(r.song_id, r.plays) for r in music.top_songs_numeric(df, k=2).collect()]
    assert numeric == [("s2", 100), ("s1", 9)]


def test_user_summaries(spark):
    df = plays(spark, [("u1", "a", "2"), ("u1", "a", "2"), ("u1", "b", "x"), ("u2", "c", "x"),
                       ("01", "c", "1")])
    got = {r.user_id: (r.n_rows, r.n_songs, r.total_plays) for r in music.user_play_totals(df).collect()}
    assert got == {"u1": (3, 2, 4), "u2": (1, 1, None), "01": (1, 1, 1)}
    assert music.distinct_users(df).first().num == 3
    assert sum(r.num for r in music.songs_per_user(df).collect()) == 5


def test_approximate_distinct_users_within_bound(spark, sf_small):
    df = spark.read.parquet(table_path(sf_small, "song_plays"))
    exact = music.distinct_users(df).first().num
    approx = music.distinct_users_approx(df).first().users
    assert abs(approx - exact) <= 0.05 * exact


def test_word_count_inline_sentences(spark):
    df = spark.createDataFrame([("hadoop spark",), ("hadoop flume",), ("spark sqoop",)], "line string")
    got = {r.word: (r.n, r.line) for r in text.word_count(df).collect()}
    assert got == {"hadoop": (2, "hadoop, 2"), "spark": (2, "spark, 2"), "flume": (1, "flume, 1"),
                   "sqoop": (1, "sqoop, 1")}


def test_words_are_compared_exactly(spark):
    df = spark.createDataFrame([("café café Spark spark",), ("  spark\tfit  ",), (None,), ("",)],
                               "line string")
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == {"café": 1, "café": 1, "Spark": 1, "spark": 1, "spark\tfit": 1}
    top = text.word_count_top(df, k=2).collect()
    assert [r.rank_no for r in top] == [1, 2]


@pytest.mark.parametrize("ages,expected", [
    (["1", "2"], 1), (["-3", "-4"], -3), (["4", None], 4), ([], None), ([" 21", "abc", "20.5", "-1"], 10),
    (["-7", "0"], -3),
])
def test_integer_mean_truncates_toward_zero(spark, ages, expected):
    df = spark.createDataFrame([(str(i), "n", a) for i, a in enumerate(ages)], "id string, name string, age string")
    assert students.int_avg(df).first().avg_age == expected
    assert students.int_avg_sql(spark, df).first().avg_age == expected


def test_sql_aggregate_works_per_group(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "-7"), ("b", "0")], "g string, age string")
    register_int_mean(spark, "myavg")
    df.createOrReplaceTempView("grouped_ages")
    got = dict(tuple(r) for r in spark.sql("SELECT g, myavg(age) FROM grouped_ages GROUP BY g").collect())
    assert got == {"a": 1, "b": -3}
    native = dict(tuple(r) for r in df.groupBy("g").agg(int_mean(F.col("age"))).collect())
    assert native == got


def test_sql_aggregate_is_a_partial_jvm_aggregate(spark):
    import contextlib
    import io

    register_int_mean(spark, "myavg")
    spark.createDataFrame([("a", "1"), ("b", "2")], "g string, age string").createOrReplaceTempView("plan_ages")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        spark.sql("SELECT g, myavg(age) FROM plan_ages GROUP BY g").explain()
    text = buf.getvalue()
    assert "partial_myavg" in text and "Pandas" not in text


def test_word_count_sees_files_added_between_runs(spark, tmp_path):
    folder = str(tmp_path)
    for line, total in (("a b", 2), ("b c", 4)):
        spark.createDataFrame([(1, line)], "line_id bigint, line string").write.mode("append").parquet(f"{folder}/text_lines.parquet")
        assert sum(r.n for r in text.run_word_count(spark, folder).collect()) == total


def test_integer_mean_needs_a_compiler_unless_pandas_is_asked_for(spark, monkeypatch):
    from quarry.operators import udaf

    monkeypatch.setattr(udaf, "_built", {})
    monkeypatch.setattr(udaf.shutil, "which", lambda name: None)
    with pytest.raises(RuntimeError, match="javac"):
        register_int_mean(spark, "myavg_missing")


def test_pandas_aggregate_agrees(spark):
    register_int_mean(spark, "myavg_py", use_pandas=True)
    df = spark.createDataFrame([("a", " 21"), ("a", "abc"), ("a", "-1"), ("b", "-7"), ("b", "0"), ("c", None)],
                               "g string, age string")
    df.createOrReplaceTempView("fallback_ages")
    got = dict(tuple(r) for r in spark.sql("SELECT g, myavg_py(age) FROM fallback_ages GROUP BY g").collect())
    assert got == {"a": 10, "b": -3, "c": None}
