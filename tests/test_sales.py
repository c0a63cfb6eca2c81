"""Sales jobs on small made-up orders: joins, exact sums, maxima and ties."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from quarry.plans import sales
from quarry.schemas import SALES_DATE_FIELDS, SALES_LINE_FIELDS, SALES_ORDER_FIELDS
from quarry.session import run_folder
from quarry.sources.files import CSV_QUOTING, read_header_csv, table_path

DATE_COLS = ["date_id", "year_month", "the_year", "the_month", "the_day", "weekday", "week_of_year",
             "quarter", "ten_day", "half_month"]


def frames(spark, dates, orders, lines):
    d = spark.createDataFrame([(i, ym, y) + ("1",) * 7 for i, ym, y in dates],
                              ", ".join(f"{c} string" for c in DATE_COLS))
    o = spark.createDataFrame(orders, "order_number string, location_id string, date_id string")
    ln = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in SALES_LINE_FIELDS))
    return d, o, ln


CAL = [("2004-1-6", "200401", "2004"), ("2005-2-1", "200502", "2005"), ("2006-1-1", "200601", "2006")]


def test_largest_line_versus_largest_order(spark):
    d, o, ln = frames(spark, CAL, [("O1", "L1", "2004-1-6"), ("O2", "L1", "2004-1-6")],
                      [("O1", "1", "I1", "1", "60", "60"), ("O1", "2", "I2", "1", "60", "60.00"),
                       ("O2", "1", "I3", "1", "100", "100")])
    assert [tuple(r) for r in sales.yearly_max_line(d, o, ln).collect()] == [("2004", 100.0)]
    assert [tuple(r) for r in sales.yearly_max_order(d, o, ln).collect()] == [("2004", 120.0)]


def test_exact_decimal_sums_and_unusable_values(spark):
    d, o, ln = frames(spark, CAL, [("O1", "L1", "2004-1-6"), ("O3", "L2", "2005-2-1")],
                      [("O1", "1", "I1", "1", "0.1", "0.10"), ("O1", "2", "I1", " 2", "0.2", "0.20"),
                       ("O1", "3", "I1", "x", "1", "N/A"), ("O3", "1", "I1", None, "1", None)])
    got = [tuple(r) for r in sales.yearly_totals(spark, d, o, ln).collect()]
    assert got == [("2004", 3.0, 0.3, 1), ("2005", None, None, 1)]
    assert [tuple(r) for r in sales.yearly_totals_frames(d, o, ln).collect()] == got


def test_repeated_headers_multiply_and_bad_dates_drop(spark):
    d, o, ln = frames(spark, CAL, [("O1", "L1", "2004-1-6"), ("O1", "L1", "2004-1-6"),
                                   ("O2", "L1", "2007-02-30"), ("O4", "L1", None)],
                      [("O1", "1", "I1", "1", "5", "5.00"), ("O2", "1", "I1", "1", "7", "7.00"),
                       ("O4", "1", "I1", "1", "9", "9"), ("O9", "1", "I1", "1", "9", "9")])
    assert [tuple(r) for r in sales.yearly_totals(spark, d, o, ln).collect()] == [("2004", 2.0, 10.0, 1)]
    assert [tuple(r) for r in sales.yearly_max_order(d, o, ln).collect()] == [("2004", 10.0)]


def test_top_line_item_keeps_ties_and_skips_years_without_amounts(spark):
    d, o, ln = frames(spark, CAL, [("O1", "L1", "2004-1-6"), ("O2", "L1", "2005-2-1")],
                      [("O1", "1", "I1", "1", "10.1", "10.1"), ("O1", "2", "I1", "1", "10.1", "10.10"),
                       ("O1", "3", "I2", "1", "3", "3"), ("O2", "1", "I3", "1", "x", None)])
    got = [tuple(r) for r in sales.top_line_item(d, o, ln).collect()]
    assert got == [("2004", "I1"), ("2004", "I1")]


def test_best_selling_and_top_items_rank_with_ties(spark):
    d, o, ln = frames(spark, CAL, [("O1", "L1", "2004-1-6")],
                      [("O1", "1", "A", "1", "1", "5"), ("O1", "2", "B", "1", "1", "5"),
                       ("O1", "3", "C", "1", "1", "2"), ("O1", "4", "D", "1", "1", "N/A")])
    assert [tuple(r) for r in sales.best_selling_item(d, o, ln).collect()] == [("2004", "A", 5.0), ("2004", "B", 5.0)]
    got = sorted(tuple(r) for r in sales.yearly_top_items(d, o, ln, k=2).collect())
    assert got == [("2004", 1, "A", 5.0), ("2004", 1, "B", 5.0)]
    got = sorted(tuple(r) for r in sales.yearly_top_items(d, o, ln, k=3).collect())
    assert got[-1] == ("2004", 3, "C", 2.0)


def test_join_coverage_reasons_add_up(spark):
    d, o, ln = frames(spark, CAL, [("O1", "L1", "2004-1-6"), ("O2", "L1", "2011-1-3"), ("O2", "L1", "2011-1-3")],
                      [("O1", "1", "A", "1", "1", "5"), ("O1", "2", "A", "1", "1", "N/A"),
                       ("O1", "3", "A", "1", "1", None), ("O2", "1", "A", "1", "1", "5"),
                       ("O9", "1", "A", "1", "1", "5")])
    folder = f"{run_folder(spark, 'test_coverage')}/quarantine"
    got = dict(tuple(r) for r in sales.join_coverage(spark, d, o, ln, folder).collect())
    assert got == {"ok": 1, "bad_amount": 2, "no_date": 1, "no_order": 1}
    lost = spark.read.csv(folder, header=True)
    assert lost.count() == 4 and "reason" in lost.columns


def test_csv_inputs_give_the_same_totals(spark, sf_tiny):
    work = run_folder(spark, "test_sales_csv")
    paths = []
    for name in (sales.DATES, sales.ORDERS, sales.LINES):
        spark.read.parquet(table_path(sf_tiny, name)).write.csv(f"{work}/{name}", header=True, **CSV_QUOTING)
        paths.append(f"{work}/{name}")
    from_csv = [tuple(r) for r in sales.yearly_totals(spark, *sales.load_csv(spark, *paths)).collect()]
    from_parquet = [tuple(r) for r in sales.run_yearly_totals(spark, sf_tiny).collect()]
    assert from_csv == from_parquet


def test_monthly_totals_add_up_to_yearly(spark, sf_tiny):
    dates, orders, lines = sales.load(spark, sf_tiny)
    yearly = {r.the_year: r for r in sales.yearly_totals_frames(dates, orders, lines).collect()}
    monthly = sales.monthly_totals(dates, orders, lines).collect()
    for year, row in yearly.items():
        months = [m for m in monthly if m.year_month.startswith(year)]
        assert sum(m.sum_qty or 0 for m in months) == pytest.approx(row.sum_qty or 0)
        assert sum(m.sum_amount or 0 for m in months) == pytest.approx(row.sum_amount or 0)


def test_quantiles_within_rank_bound(spark, sf_tiny):
    dates, orders, lines = sales.load(spark, sf_tiny)
    approx = {r.the_year: r for r in sales.amount_quantiles_approx(dates, orders, lines).collect()}
    rows = sales.joined_lines(dates, orders, lines).where("amount is not null").select("the_year", "amount").collect()
    import math
    for year, row in approx.items():
        values = sorted(float(r.amount) for r in rows if r.the_year == year)
        n = len(values)
        assert row.n_lines == n
        for p, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            slack = max(1, int(0.01 * n))
            window = values[max(0, target - 1 - slack): target + slack]
            assert got in window


def test_bucketed_inputs_join_without_shuffling_either_side(spark, sf_tiny):
    import contextlib
    import io

    location = run_folder(spark, "test_sales_bucketed")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sales_bucketed LOCATION '{location}'")
    sales.save_bucketed(*sales.load(spark, sf_tiny), "sales_bucketed", buckets=8)
    dates, orders, lines = sales.load_bucketed(spark, "sales_bucketed")
    report = sales.monthly_totals(dates, orders, lines)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            report.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = buf.getvalue()
    assert "SortMergeJoin [order_number" in plan
    assert "Exchange hashpartitioning(order_number" not in plan
    expected = sales.monthly_totals(*sales.load(spark, sf_tiny))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, expected.collect()))


def test_broadcast_only_after_the_size_check(spark):
    import contextlib
    import io

    from quarry.operators.joins import broadcast_if_small

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).selectExpr("id % 10 AS k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = []
        for dim in (broadcast_if_small(small, 100), broadcast_if_small(big, 100)):
            buf = io.StringIO()
            with contextlib.redirect_stdout(buf):
                facts.join(dim, "k").explain()
            plans.append(buf.getvalue())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0]
    assert "BroadcastHashJoin" not in plans[1]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_very_large_amounts_are_summed(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        d, o, ln = frames(spark, CAL, [("O1", "L1", "2004-1-6")], [("O1", "1", "A", "1", "1", "100000000000000000000.00")] * 2)
        assert sales.yearly_totals(spark, d, o, ln).first().sum_amount == 2e20
        assert sales.monthly_totals(d, o, ln).first().sum_amount == 2e20
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_many_header_copies_multiply_sums_exactly(spark):
    copies = [("O1", "L1", "2004-1-6")] * 500 + [("O2", "L2", "2005-2-1")]
    d, o, ln = frames(spark, CAL, copies,
                      [("O1", "1", "A", "2", "0.01", "0.01"), ("O1", "2", "B", "1", "0.02", "0.02"),
                       ("O2", "1", "A", "1", "3", "3.00")])
    got = [tuple(r) for r in sales.yearly_totals(spark, d, o, ln).collect()]
    assert got == [("2004", 1500.0, 15.0, 1), ("2005", 1.0, 3.0, 1)]
    assert [tuple(r) for r in sales.yearly_totals_frames(d, o, ln).collect()] == got
    assert [tuple(r) for r in sales.yearly_max_order(d, o, ln).collect()] == [("2004", 15.0), ("2005", 3.0)]
    items = sorted(tuple(r) for r in sales.item_totals(d, o, ln).collect())
    assert [(y, i, float(t)) for y, i, t in items] == [("2004", "A", 5.0), ("2004", "B", 10.0), ("2005", "A", 3.0)]


def write_text(folder, name, header, rows, part="part-0.csv"):
    (folder / name).mkdir(exist_ok=True)
    (folder / name / part).write_text("\n".join(",".join(x) for x in [header, *rows]) + "\n", encoding="utf-8")


def test_text_reports_find_columns_by_name_and_replace_earlier_ones(spark, tmp_path):
    write_text(tmp_path, "dates", list(reversed(DATE_COLS)), [["1"] * 7 + [y, ym, i] for i, ym, y in CAL])
    write_text(tmp_path, "orders", ["date_id", "note", "location_id", "order_number"], [["2004-1-6", "x", "L1", "O1"], ["2005-2-1", "x", "L1", "O2"]])
    columns = ["amount", "item_id", "order_number", "qty", "row_num", "price"]
    write_text(tmp_path, "lines", columns, [["5.50", "I1", "O1", "2", "1", "1"], ["5.5", "I2", "O1", "1", "2", "1"], ["N/A", "I1", "O2", "1", "1", "1"]])
    paths = [str(tmp_path / name) for name in ("dates", "orders", "lines")]
    report = lambda: sorted(map(tuple, sales.text_reports(spark, *paths, str(tmp_path / "out")).collect()))
    assert report() == report() == [("2004", 3.0, 11.0, 1, 5.5, 2), ("2005", 1.0, None, 1, None, 0)]
    write_text(tmp_path, "lines", columns, [["7", "I1", "O1", "2", "1", "1"]])
    assert report() == [("2004", 2.0, 7.0, 1, 7.0, 1)]
    with pytest.raises(ValueError):
        sales.text_reports(spark, *paths[:2], str(tmp_path / "out" / "yearly_totals"), str(tmp_path / "out"))


def test_files_with_other_headers_fail_instead_of_mixing_columns(spark, tmp_path):
    write_text(tmp_path, "orders", ["order_number", "location_id", "date_id"], [["O1", "L1", "2004-1-6"]])
    write_text(tmp_path, "orders", ["date_id", "order_number", "location_id"], [["2004-1-6", "O2", "L1"]], "part-1.csv")
    with pytest.raises(Exception, match="(?i)header"):
        read_header_csv(spark, str(tmp_path / "orders"), ["order_number", "date_id"]).collect()
    with pytest.raises(ValueError, match="no column store"):
        read_header_csv(spark, str(tmp_path / "orders"), ["store"])


def test_basket_rules_with_a_very_large_basket(spark, monkeypatch):
    monkeypatch.setattr(sales, "BASKET_CELL", 7)
    draw = random.Random(4)
    baskets = {f"O{i}": draw.choices([f"I{k}" for k in range(40)], k=draw.randint(1, 4)) for i in range(300)}
    baskets["all"] = [f"I{k}" for k in range(60)]  # items 40 to 59 are sold once only
    rows = [(order, "1", item, None, "1", None) for order, items in baskets.items() for item in items]
    sets, expected = {order: set(items) for order, items in baskets.items()}, {}
    for a, b in itertools.permutations(baskets["all"], 2):
        held = [sum(a in s for s in sets.values()), sum(b in s for s in sets.values()), sum({a, b} <= s for s in sets.values())]
        if held[2] * 1000 >= 10 * len(sets):
            expected[a, b] = (held[2], held[2] / held[0], held[2] / held[0] * len(sets) / held[1])
    lines = frames(spark, CAL, [("O1", "L1", "2004-1-6")], rows)[2]
    for df in (lines, lines.unionAll(lines)):
        got = {(r.item_id, r.with_item_id): (r.n_orders, r.confidence, pytest.approx(r.lift)) for r in sales.basket_rules(df, per_thousand=10).collect()}
        assert got == expected and len(got) > 20


def test_fact_table_places_every_distinct_line_once_and_replaces_earlier_runs(spark, tmp_path):
    frame = lambda rows, fields: spark.createDataFrame(rows, ", ".join(f"{name} string" for name in fields))
    dates = frame([("2004-1-6",) + ("1",) * 9, ("someday",) + ("1",) * 9], SALES_DATE_FIELDS)
    orders = frame([("o1", "L1", "2004-1-6"), ("o1", "L1", "2004-1-6"), ("o2", "L2", "someday"), ("o3", "L3", "2011-1-3"), ("o4", "L4", None)],
                   SALES_ORDER_FIELDS)
    lines = frame([("o1", "1", "i", " 12.500 ", "1.00010", "-3.120"), ("o1", "1", "i", "N/A", "1.00001", "1" + "0" * 16),
                   ("o2", "1", "i", "100", None, "1" + "0" * 15), ("o3", "1", "i", "1", "1", "1"), ("o4", "1", "i", "1", "1", "1"),
                   ("o9", "1", "i", "x", "", None), (None, "1", "i", "1", "1", "1")], SALES_LINE_FIELDS)
    for loaded in (lines.unionAll(lines), lines):
        facts = sales.save_fact_table(spark, dates, orders, loaded, str(tmp_path / "out"))
        day = dt.date(2004, 1, 6)
        assert sorted(map(tuple, facts.collect()), key=str) == sorted([
            ("o1", "1", "i", "L1", day, Decimal("12.5"), Decimal("1.0001"), Decimal("-3.12")), ("o1", "1", "i", "L1", day, None, None, None),
            ("o2", "1", "i", "L2", None, Decimal(100), None, Decimal(10 ** 15))], key=str)
        aside = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
        assert sorted(((r.order_number or ""), r.qty, r.reason) for r in aside.collect()) == [
            ("", "1", "no_order"), ("o3", "1", "no_date"), ("o4", "1", "no_date"), ("o9", "x", "no_order")]
