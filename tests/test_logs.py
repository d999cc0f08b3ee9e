import re

import pytest

from dunlin.operators import logs as ops
from dunlin.plans import logs as jobs
from tests.oracle import assert_same_rows, duck

# Made-up log lines for the hand-worked cases.
LINES = [
    "1.1.1.1\t\t\t20140101120000\thttp://a.ru/1\t100\t200\tChrome/5.0 (X11)",
    "1.1.1.1\t\t\t20140101130000\thttp://a.ru/2\t-\t404\tOpera/9 x",
    "3.3.3.3\t\t\t20140102000001\thttp://b.com/\t7\t200\tcurl",
    "garbage",
    "",
    "4.4.4.4\t\t\t\t20140103000000\t/x\t1\t200\tA b",
    "5.5.5.5\t\t\t20140104000000\t\t/y\t99999999999\t500\tB c",
]
USERS = [
    ("1.1.1.1", "Chrome", "male", 30),
    ("1.1.1.1", "Chrome", "female", 25),
    ("1.1.1.1", "Opera", "Male", 40),
    ("9.9.9.9", "Safari", "female", 20),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def test_parse_hand_cases(raw):
    rows = ops.parse_access_log(raw).collect()
    assert rows[0].user_agent == "Chrome/5.0" and rows[0].page_size == 100 and rows[0].date == "20140101"
    assert rows[1].page_size is None and rows[1].http_status == 404
    assert all(v is None for v in rows[2]) and all(v is None for v in rows[3]) and all(v is None for v in rows[4])
    # four tabs after the IP: the date group is empty and the fields shift by one
    assert rows[5].date == "" and rows[5].request == "20140103000000" and rows[5].page_size is None
    assert rows[6].request == "/y" and rows[6].page_size is None and rows[6].http_status == 500


def test_busiest_days_and_browsers(spark, raw):
    logs = ops.parse_access_log(raw.limit(4))
    assert [tuple(r) for r in ops.busiest_days(logs).collect()] == [("20140101", 2), (None, 2)]
    users = spark.createDataFrame(USERS, "ip string, browser string, sex string, age int")
    got = [tuple(r) for r in ops.visits_by_browser_and_sex(logs, users).collect()]
    assert got == [("Chrome", 2, 2), ("Opera", 0, 0)]
    assert ops.distinct_days(logs).first().days == 1


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.busiest_days, jobs.BUSIEST_DAYS_SQL),
        (jobs.browser_sex_visits, jobs.BROWSER_SEX_VISITS_SQL),
        (jobs.distinct_log_days, jobs.DISTINCT_LOG_DAYS_SQL),
        (jobs.unmatched_log_lines, jobs.UNMATCHED_LOG_LINES_SQL),
        (jobs.visits_by_region, jobs.VISITS_BY_REGION_SQL),
        (jobs.daily_status_counts, jobs.DAILY_STATUS_COUNTS_SQL),
        (jobs.daily_bytes_served, jobs.DAILY_BYTES_SERVED_SQL),
        (jobs.top_requests_per_day, jobs.TOP_REQUESTS_PER_DAY_SQL),
        (jobs.top_agents, jobs.TOP_AGENTS_SQL),
        (jobs.distinct_visitors_per_day, jobs.DISTINCT_VISITORS_PER_DAY_SQL),
        (jobs.age_band_visits, jobs.AGE_BAND_VISITS_SQL),
        (jobs.heaviest_ips, jobs.HEAVIEST_IPS_SQL),
        (jobs.unprofiled_ip_requests, jobs.UNPROFILED_IP_REQUESTS_SQL),
        (jobs.error_rate_by_day, jobs.ERROR_RATE_BY_DAY_SQL),
        (jobs.conflicting_profiles, jobs.CONFLICTING_PROFILES_SQL),
        (jobs.load_logs_by_day, jobs.LOGS_BY_DAY_SQL),
        (jobs.daily_agent_share, jobs.DAILY_AGENT_SHARE_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_log_jobs_match_reference_sql(spark, data_root, job, sql, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(job(spark, table_dir), duck(table_dir), sql)


def test_approx_visitors_within_bound(spark, sf_small):
    exact = {r.date: r.visitors for r in jobs.distinct_visitors_per_day(spark, sf_small).collect()}
    approx = {r.date: r.visitors for r in jobs.approx_visitors_per_day(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (2 if n < 20 else 0.15 * n)


def test_day_partitions_overwrite_only_present_days(spark, raw, tmp_path):
    path = str(tmp_path / "logs")
    # an empty date would share the NULL partition folder, so this input has none
    raw = raw.where(~raw.line.startswith("4.4.4.4"))
    jobs.partition_logs_by_day(raw, path)
    # reload only the line of 2014-01-02 with a changed status: other days stay as they were
    changed = spark.createDataFrame([("3.3.3.3\t\t\t20140102000001\thttp://b.com/\t7\t201\tcurl x",)], "line string")
    jobs.partition_logs_by_day(changed, path)
    table = jobs.read_logs_table(spark, path)
    assert table.where("date = '20140102'").first().http_status == 201
    assert table.where("date = '20140101'").count() == 2
    assert table.where("date IS NULL").count() == 3
    # a rerun on the same input leaves the table unchanged
    before = sorted(map(tuple, jobs.read_logs_table(spark, path).collect()), key=str)
    jobs.partition_logs_by_day(changed, path)
    jobs.partition_logs_by_day(raw, path)
    assert sorted(map(tuple, jobs.read_logs_table(spark, path).collect()), key=str) == before
    plan = table.where("date = '20140101'")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(date#\d+ = 20140101\)", plan)


def python_sessions(times, gap):
    by_ip = {}
    for ip, ts in times:
        by_ip.setdefault(ip, []).append(ts)
    sessions, visitors = {}, {}
    for ip, stamps in by_ip.items():
        stamps.sort()
        last = None
        for ts in stamps:
            if last is None or (ts - last).total_seconds() > gap:
                day = ts.strftime("%Y%m%d")
                sessions[day] = sessions.get(day, 0) + 1
                visitors.setdefault(day, set()).add(ip)
            last = ts
    return {d: (n, len(visitors[d])) for d, n in sessions.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sessions_against_python(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    times = [(r.ip, r.ts) for r in ops.request_times(spark.read.parquet(f"{table_dir}/access_log.parquet")).collect()]
    want = python_sessions(times, 1800)
    got = {r.date: (r.sessions, r.visitors) for r in jobs.visit_sessions(spark, table_dir).collect()}
    assert got == want
    # finer buckets stitch to the same sessions
    fine = ops.sessions_per_day(ops.request_times(spark.read.parquet(f"{table_dir}/access_log.parquet")), bucket="minute")
    assert {r.date: (r.sessions, r.visitors) for r in fine.collect()} == want


def test_sessions_hand_case(spark):
    import datetime as dt

    base = dt.datetime(2014, 1, 1, 23, 50)
    minutes = [0, 20, 45, 90, 100]  # gaps of 20, 25, 45, 10 minutes: sessions start at 0 and 90
    times = spark.createDataFrame([("a", base + dt.timedelta(minutes=m)) for m in minutes] + [("b", base)], "ip string, ts timestamp")
    got = {r.date: (r.sessions, r.visitors) for r in ops.sessions_per_day(times).collect()}
    assert got == {"20140101": (2, 2), "20140102": (1, 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_retention_matches_reference_sql(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(jobs.visitor_retention(spark, table_dir), duck(table_dir), jobs.VISITOR_RETENTION_SQL)
