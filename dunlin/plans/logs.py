"""Access-log jobs: load into a day-partitioned table, and reports over requests, days and visitors.

Every report parses the raw ``access_log`` lines itself (see ``dunlin.operators.logs``); lines that
do not fit the format become all-NULL rows, so they still count where a report counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import logs as ops
from dunlin.session import workspace
from dunlin.sinks.catalog import define_table, named_table
from dunlin.sinks.partitions import partition_columns, read_partitioned
from dunlin.sinks.writers import write_partitioned
from dunlin.sources.tables import TABLE_SCHEMAS, read_table


def parsed_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.parse_access_log(read_table(spark, table_dir, "access_log"))


def partition_logs_by_day(raw: DataFrame, path: str) -> None:
    """Parse raw lines and write them under ``path`` partitioned by ``date``.

    Only the days present in ``raw`` are replaced; a rerun on the same input changes nothing.
    A day is spread over several writer tasks by IP and request, so one busy day or one busy IP
    does not end up in a single task.
    """
    write_partitioned(ops.parse_access_log(raw), path, by=["date"], spread=["ip", "request"])


def read_logs_table(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned log table; ``date`` stays a string and filters on it prune folders."""
    return read_partitioned(spark, path, ops.LOGS_SCHEMA, by=["date"])


def load_logs_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    path = workspace(spark, "logs_by_day")
    partition_logs_by_day(read_table(spark, table_dir, "access_log"), path)
    return read_logs_table(spark, path)


def busiest_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.busiest_days(parsed_logs(spark, table_dir), k=10)


def browser_sex_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    users = read_table(spark, table_dir, "user_profiles")
    return ops.visits_by_browser_and_sex(parsed_logs(spark, table_dir), users, limit=10)


def distinct_log_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.distinct_days(parsed_logs(spark, table_dir))


def unmatched_log_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine the lines that do not fit the log format, then return the table as read back."""
    path = workspace(spark, "unmatched_log_lines")
    ops.unmatched_lines(read_table(spark, table_dir, "access_log")).write.mode("overwrite").parquet(path)
    return spark.read.schema("line string, n long").parquet(path)


def visits_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    regions = read_table(spark, table_dir, "ip_regions")
    return ops.visits_by_region(parsed_logs(spark, table_dir), regions)


def daily_status_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.daily_status_counts(parsed_logs(spark, table_dir))


def daily_bytes_served(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.daily_bytes_served(parsed_logs(spark, table_dir))


def top_requests_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.top_requests_per_day(parsed_logs(spark, table_dir), k=10)


def top_agents(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.top_agents(parsed_logs(spark, table_dir), k=20)


def distinct_visitors_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.visitors_per_day(parsed_logs(spark, table_dir), exact=True)


def approx_visitors_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.visitors_per_day(parsed_logs(spark, table_dir), exact=False, rsd=0.05)


def age_band_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    users = read_table(spark, table_dir, "user_profiles")
    return ops.visits_by_age_band(parsed_logs(spark, table_dir), users)


def heaviest_ips(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.heaviest_ips(parsed_logs(spark, table_dir), k=20)


def unprofiled_ip_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    users = read_table(spark, table_dir, "user_profiles")
    return ops.unprofiled_ip_requests(parsed_logs(spark, table_dir), users)


def error_rate_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.error_rate_by_day(parsed_logs(spark, table_dir))


def conflicting_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.conflicting_profiles(read_table(spark, table_dir, "user_profiles"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own names.
# RE2 has no vertical tab in \s, so the whitespace classes are spelled out.
_WS = r"[\t\n\x0B\f\r ]"
_NWS = r"[^\t\n\x0B\f\r ]"
_LINE = rf"^({_NWS}*)\t{{3}}({_NWS}*)\t+({_NWS}*)\t+({_NWS}*)\t+({_NWS}*)\t+({_NWS}*){_WS}"

PARSED_LOGS_SQL = f"""
SELECT CASE WHEN m THEN regexp_extract(line, '{_LINE}', 1) END AS ip,
       CASE WHEN m THEN regexp_extract(line, '{_LINE}', 3) END AS request,
       CASE WHEN m THEN TRY_CAST(regexp_extract(line, '{_LINE}', 4) AS INTEGER) END AS page_size,
       CASE WHEN m THEN TRY_CAST(regexp_extract(line, '{_LINE}', 5) AS INTEGER) END AS http_status,
       CASE WHEN m THEN regexp_extract(line, '{_LINE}', 6) END AS user_agent,
       CASE WHEN m THEN substring(regexp_extract(line, '{_LINE}', 2), 1, 8) END AS date
FROM (SELECT line, regexp_matches(line, '{_LINE}') AS m FROM access_log)
"""

LOGS_BY_DAY_SQL = PARSED_LOGS_SQL

BUSIEST_DAYS_SQL = f"""
SELECT date, count(*) AS cnt FROM ({PARSED_LOGS_SQL}) GROUP BY date
ORDER BY cnt DESC, date ASC NULLS LAST LIMIT 10
"""

BROWSER_SEX_VISITS_SQL = f"""
SELECT u.browser, CAST(count_if(u.sex = 'male') AS BIGINT) AS male,
       CAST(count_if(u.sex = 'female') AS BIGINT) AS female
FROM ({PARSED_LOGS_SQL}) l JOIN user_profiles u ON l.ip = u.ip
GROUP BY u.browser ORDER BY u.browser ASC NULLS LAST LIMIT 10
"""

DISTINCT_LOG_DAYS_SQL = f"SELECT count(DISTINCT date) AS days FROM ({PARSED_LOGS_SQL})"

UNMATCHED_LOG_LINES_SQL = f"""
SELECT line, count(*) AS n FROM access_log
WHERE NOT coalesce(regexp_matches(line, '{_LINE}'), false) GROUP BY line
"""

VISITS_BY_REGION_SQL = f"""
SELECT r.region, count(*) AS requests, count(DISTINCT l.ip) AS visitors
FROM ({PARSED_LOGS_SQL}) l LEFT JOIN ip_regions r ON l.ip = r.ip
WHERE l.ip IS NOT NULL GROUP BY r.region
"""

DAILY_STATUS_COUNTS_SQL = f"SELECT date, http_status, count(*) AS cnt FROM ({PARSED_LOGS_SQL}) GROUP BY ALL"

DAILY_BYTES_SERVED_SQL = f"""
SELECT date, count(*) AS requests, CAST(count_if(page_size IS NULL) AS BIGINT) AS missing_size,
       CAST(sum(page_size) AS BIGINT) AS bytes
FROM ({PARSED_LOGS_SQL}) GROUP BY date
"""

TOP_REQUESTS_PER_DAY_SQL = f"""
SELECT date, rank, request, cnt FROM (
  SELECT date, request, cnt,
         CAST(row_number() OVER (PARTITION BY date ORDER BY cnt DESC, request ASC) AS INTEGER) AS rank
  FROM (SELECT date, request, count(*) AS cnt FROM ({PARSED_LOGS_SQL})
        WHERE date IS NOT NULL AND request IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

TOP_AGENTS_SQL = f"""
SELECT user_agent, count(*) AS cnt FROM ({PARSED_LOGS_SQL}) WHERE user_agent IS NOT NULL
GROUP BY user_agent ORDER BY cnt DESC, user_agent ASC LIMIT 20
"""

DISTINCT_VISITORS_PER_DAY_SQL = f"""
SELECT date, count(*) AS requests, count(DISTINCT ip) AS visitors
FROM ({PARSED_LOGS_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

AGE_BAND_VISITS_SQL = f"""
SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, count(*) AS pairs,
       CAST(count_if(u.sex = 'male') AS BIGINT) AS male, CAST(count_if(u.sex = 'female') AS BIGINT) AS female
FROM ({PARSED_LOGS_SQL}) l JOIN user_profiles u ON l.ip = u.ip GROUP BY 1
"""

HEAVIEST_IPS_SQL = f"""
SELECT ip, count(*) AS cnt, count(*) / sum(count(*)) OVER () AS share
FROM ({PARSED_LOGS_SQL}) WHERE ip IS NOT NULL GROUP BY ip
ORDER BY cnt DESC, ip ASC LIMIT 20
"""

UNPROFILED_IP_REQUESTS_SQL = f"""
SELECT ip, count(*) AS cnt FROM ({PARSED_LOGS_SQL}) l
WHERE ip IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.ip = l.ip) GROUP BY ip
"""

ERROR_RATE_BY_DAY_SQL = f"""
SELECT date, count(*) AS requests, CAST(count_if(http_status >= 400) AS BIGINT) AS errors,
       count_if(http_status >= 400) / count(*) AS error_rate
FROM ({PARSED_LOGS_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

CONFLICTING_PROFILES_SQL = """
SELECT ip, count(*) AS rows,
       count(DISTINCT (coalesce(browser, '<null>'), browser IS NULL, coalesce(sex, '<null>'), sex IS NULL,
                       coalesce(age, -1), age IS NULL)) AS variants
FROM user_profiles GROUP BY ip HAVING count(*) > 1
"""


def daily_agent_share(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.daily_agent_share(parsed_logs(spark, table_dir))


DAILY_AGENT_SHARE_SQL = f"""
SELECT date, user_agent, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM ({PARSED_LOGS_SQL}) WHERE date IS NOT NULL AND user_agent IS NOT NULL GROUP BY date, user_agent
"""


def visit_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions (30-minute inactivity gap per IP) and the IPs starting them, per day."""
    return ops.sessions_per_day(ops.request_times(read_table(spark, table_dir, "access_log")), gap_seconds=1800)


def visitor_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many new visitors of each day come back, and after how many days."""
    return ops.visitor_retention(parsed_logs(spark, table_dir))


VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT ip, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM ({PARSED_LOGS_SQL})
           WHERE ip IS NOT NULL AND regexp_matches(date, '^[0-9]{{8}}$')),
     f AS (SELECT ip, min(day) AS first_day FROM v GROUP BY ip),
     c AS (SELECT first_day, count(*) AS cohort FROM f WHERE first_day IS NOT NULL GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days, count(*) AS visitors, cohort, count(*) / cohort AS share
FROM v JOIN f USING (ip) JOIN c USING (first_day) WHERE day IS NOT NULL GROUP BY first_day, day, cohort
"""


def store_log_files(spark: SparkSession, table_dir: str, path: str) -> None:
    """Write the visitor files under ``path``: regions, users, raw log rows, and log rows in folders by day."""
    read_table(spark, table_dir, "ip_regions").write.mode("overwrite").parquet(f"{path}/ip_regions")
    read_table(spark, table_dir, "user_profiles").write.mode("overwrite").parquet(f"{path}/users")
    lines = read_table(spark, table_dir, "access_log")
    ops.parse_access_log(lines, whole_date=True).write.mode("overwrite").parquet(f"{path}/logs_raw")
    partition_logs_by_day(lines, f"{path}/logs")


def define_log_tables(spark: SparkSession, path: str) -> None:
    """Define ``ip_regions``, ``users``, ``logs_raw`` and ``logs`` over the files under ``path``."""
    define_table(spark, "ip_regions", TABLE_SCHEMAS["ip_regions"], f"{path}/ip_regions")
    define_table(spark, "users", TABLE_SCHEMAS["user_profiles"], f"{path}/users")
    define_table(spark, "logs_raw", ops.LOGS_SCHEMA, f"{path}/logs_raw")
    define_table(spark, "logs", f"{ops.LOGS_SCHEMA}, date_is_empty boolean", f"{path}/logs", partition_by=partition_columns(["date"]))


def log_table_sizes(spark: SparkSession) -> DataFrame:
    """Rows and distinct IPs found under each name, for ``logs`` by date.

    Rows are first counted per IP, so that a busy IP or day is spread over all tasks.
    """
    found = None
    for name in ("ip_regions", "users", "logs_raw", "logs"):
        date = F.col("date") if name == "logs" else F.lit(None).cast("string")
        per_ip = named_table(spark, name).groupBy(F.lit(name).alias("name"), date.alias("date"), "ip").agg(F.count(F.lit(1)).alias("n"))
        counts = per_ip.groupBy("name", "date").agg(F.sum("n").alias("row_count"), F.count("ip").alias("ips"))
        found = counts if found is None else found.unionByName(counts)
    return found


def stored_log_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store the visitor files, define named tables over them, and report what the names hold."""
    path = workspace(spark, "stored_log_tables")
    store_log_files(spark, table_dir, path)
    define_log_tables(spark, path)
    return log_table_sizes(spark)


STORED_LOG_TABLES_SQL = f"""
SELECT 'ip_regions' AS name, CAST(NULL AS VARCHAR) AS date, count(*) AS row_count, count(DISTINCT ip) AS ips FROM ip_regions
UNION ALL SELECT 'users', NULL, count(*), count(DISTINCT ip) FROM user_profiles
UNION ALL SELECT 'logs_raw', NULL, count(*), count(DISTINCT ip) FROM ({LOGS_BY_DAY_SQL})
UNION ALL SELECT 'logs', date, count(*), count(DISTINCT ip) FROM ({LOGS_BY_DAY_SQL}) GROUP BY date
"""


def active_visitors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily, weekly and monthly active visitors, from one stored sketch per day."""
    path = workspace(spark, "active_visitors")
    ops.daily_visitor_sketches(parsed_logs(spark, table_dir)).write.parquet(path)
    sketches = spark.read.schema("day date, visitors binary").parquet(path)
    return ops.active_visitors(sketches, {"day_visitors": 1, "week_visitors": 7, "month_visitors": 30})
