"""Raw text files loaded as tables that the jobs read. The rows are made up for the test."""

from __future__ import annotations

from quarry.__main__ import main
from quarry.plans import music, raw_text
from quarry.schemas import HOTEL_FIELDS
from quarry.sources.files import read_table


def test_every_format_is_loaded_and_replaced(spark, tmp_path, capsys):
    raw, tables = tmp_path / "raw", str(tmp_path / "tables")
    raw.mkdir()
    texts = {
        "hotel_records": ",".join(HOTEL_FIELDS) + "\n" + ",".join(["h1", '"Inn, ""Old"""', *["NULL"] * 22]) + "\n",
        "song_plays": '1000002 s1 7\n1000002 "s 2" ""\n1000002 s3 \n',
        "student_info": '1,Ann,20\n2," Bo\nb ",\n',
        "sales_dates": "the_year,date_id,year_month,the_month,the_day,weekday,week_of_year,quarter,ten_day,half_month\n2004,2004-1-6,200401,1,6,2,2,1,1,1\n",
        "sales_orders": "date_id,order_number,location_id\n2004-1-6,O1,L1\n",
        "sales_order_lines": "order_number,row_num,item_id,amount,price,qty\nO1,1,I1,5.5,5.5,1\n",
    }
    for name, text in texts.items():
        (raw / f"{name}.txt").write_text(text, encoding="utf-8")
    for _ in range(2):
        main(["load-text", str(raw), "--output", tables])
    assert "sales_order_lines" in capsys.readouterr().out
    read = lambda name: sorted(map(tuple, read_table(spark, tables, name).collect()), key=repr)
    assert read("song_plays") == [("1000002", "s 2", ""), ("1000002", "s1", "7"), ("1000002", "s3", None)]
    assert read("student_info") == [("1", "Ann", "20"), ("2", " Bo\nb ", None)] and read("hotel_records")[0][:3] == ("h1", 'Inn, "Old"', "NULL")
    assert tuple(raw_text.profile(read_table(spark, tables, "song_plays"), "p").first()) == ("p", 3, 1, 1, 3 * 7 + 2 + 3 + 2 + 1)
    assert music.run_songs_per_user(spark, tables).first().num == 3
    main(["sales-yearly-totals", tables])
    assert "5.5" in capsys.readouterr().out
    main(["sales-text-reports", str(raw), "--output", str(tmp_path / "reports")])
    assert "5.5" in capsys.readouterr().out and (tmp_path / "reports" / "top_line_item").is_dir()
