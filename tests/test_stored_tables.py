"""Named tables over stored files, and visitors counted from daily sketches."""

import datetime

import pytest

from dunlin.plans import logs
from dunlin.sinks.catalog import define_table, find_new_partitions, named_table
from dunlin.sinks.partitions import partition_columns
from dunlin.operators.logs import active_visitors, daily_visitor_sketches
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_named_tables_hold_the_stored_rows(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    for _ in range(2):  # defining the names again changes nothing
        assert_same_rows(logs.stored_log_tables(spark, table_dir), duck(table_dir), logs.STORED_LOG_TABLES_SQL)


def test_dropped_names_keep_their_files_and_new_days_show_up(spark, tmp_path):
    line = "1.1.1.{}\t\t\t201401{:02}101010\thttp://a.b/\t12\t200\tAgent/1 x"
    lines = [spark.createDataFrame([(line.format(i, day),) for i in range(3)], "line string") for day in (1, 2)]
    path = str(tmp_path / "it's here")
    schema, by = f"{logs.ops.LOGS_SCHEMA}, date_is_empty boolean", partition_columns(["date"])
    logs.partition_logs_by_day(lines[0], path)
    define_table(spark, "days", schema, path, by)
    logs.partition_logs_by_day(lines[1], path)
    find_new_partitions(spark, "days")
    assert sorted(r.date for r in named_table(spark, "days").collect()) == ["20140101"] * 3 + ["20140102"] * 3
    spark.sql("DROP TABLE days")
    define_table(spark, "days", schema, path, by)
    assert named_table(spark, "days").where("date = '20140102'").count() == 3
    spark.sql("DROP TABLE days")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_active_visitors_are_near_the_exact_numbers(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    exact = duck(table_dir).sql(f"""
        WITH v AS (SELECT DISTINCT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, ip FROM ({logs.LOGS_BY_DAY_SQL})
                   WHERE ip IS NOT NULL AND regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL),
             d AS (SELECT DISTINCT day FROM v)
        SELECT d.day, count(DISTINCT ip) FILTER (v.day = d.day), count(DISTINCT ip) FILTER (v.day > d.day - 7), count(DISTINCT ip)
        FROM d JOIN v ON v.day <= d.day AND v.day > d.day - 30 GROUP BY d.day""").fetchall()
    found = {r[0]: r[1:] for r in logs.active_visitors(spark, table_dir).collect()}
    assert found.keys() == {r[0] for r in exact}
    for day, *numbers in exact:
        for got, want in zip(found[day], numbers):
            assert abs(got - want) <= (1 if want < 20 else 0.05 * want)


def test_a_visitor_counts_once_in_any_range(spark):
    rows = [("a", "20140130"), ("b", "20140130"), ("a", "20140201"), ("", "20140201"), (None, "20140201"), ("c", "20140231"), ("c", "2014")]
    sketches = daily_visitor_sketches(spark.createDataFrame(rows, "ip string, date string"))
    found = {tuple(r) for r in active_visitors(sketches, {"one": 1, "two": 2, "three": 3}).collect()}
    assert found == {(datetime.date(2014, 1, 30), 2, 2, 2), (datetime.date(2014, 2, 1), 2, 2, 3)}
