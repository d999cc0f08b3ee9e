"""Access-log parsing and the per-day, per-IP and per-visitor reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.fence import select_once
from dunlin.operators.ranking import top_k, top_k_per_group

# A log line: IP, exactly three tabs, then date, request, page size, status and agent separated by
# tab runs; the agent group is only its first token and must be followed by whitespace.
LOG_LINE_PATTERN = r"^(\S*)\t{3}(\S*)\t+(\S*)\t+(\S*)\t+(\S*)\t+(\S*)\s.*"

LOG_COLUMNS = ["ip", "request", "page_size", "http_status", "user_agent", "date"]
LOGS_SCHEMA = "ip string, request string, page_size int, http_status int, user_agent string, date string"


def _split_lines(raw: DataFrame, line_col: str) -> DataFrame:
    """``matched, groups`` per line: the match test and the six groups, computed once per line
    (behind a generator, since expressions used only inside ``when`` branches are not shared)."""
    line = F.col(line_col)
    groups = F.split(F.regexp_replace(line, "(?s)" + LOG_LINE_PATTERN, "$1\t$2\t$3\t$4\t$5\t$6"), "\t", -1)
    return select_once(raw, line.rlike(LOG_LINE_PATTERN).alias("matched"), groups.alias("groups"))


def _group(i: int):
    return F.when(F.col("matched"), F.get(F.col("groups"), i))


def parse_access_log(raw: DataFrame, line_col: str = "line", whole_date: bool = False) -> DataFrame:
    """Typed log rows, one per input line; a line that does not match the format is all NULL.

    The pattern is applied once to rewrite a matching line into its six groups joined by tabs
    (no group can hold whitespace), then split; integers that do not parse are NULL. ``date`` is the
    day, or all digits of the time with ``whole_date``.
    """
    return _split_lines(raw, line_col).select(
        _group(0).alias("ip"),
        _group(2).alias("request"),
        _group(3).try_cast("int").alias("page_size"),
        _group(4).try_cast("int").alias("http_status"),
        _group(5).alias("user_agent"),
        (_group(1) if whole_date else F.substring(_group(1), 1, 8)).alias("date"),
    )


def request_times(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """``ip, ts`` of every matched line whose raw date is a valid ``yyyyMMddHHmmss`` time."""
    ts = F.try_to_timestamp(_group(1), F.lit("yyyyMMddHHmmss"))
    return (
        _split_lines(raw, line_col)
        .select(_group(0).alias("ip"), ts.alias("ts"))
        .where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    )


def sessions_per_day(times: DataFrame, gap_seconds: int = 1800, bucket: str = "hour") -> DataFrame:
    """Visits split into sessions per IP by gaps longer than ``gap_seconds``; per day of the
    session's first request: ``sessions`` and ``visitors`` (distinct IPs starting one).

    The distinct request times are gathered per (IP, time bucket), so a busy IP is spread over one
    row per bucket, with at most one time a second. Sessions are then stitched across buckets: a
    bucket opens a session when its first request comes more than the gap after the previous active
    bucket's last one.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    active = (
        times.groupBy("ip", F.date_trunc(bucket, "ts").alias("bucket"))
        .agg(F.array_sort(F.collect_set("ts")).alias("times"))
        .select(
            "ip",
            "bucket",
            F.get("times", F.lit(0)).alias("first"),
            F.element_at("times", -1).alias("last"),
            F.filter("times", lambda t, i: t > F.get("times", i - 1) + gap).alias("inner"),
        )
    )
    previous = F.lag("last").over(Window.partitionBy("ip").orderBy("bucket"))
    opens = F.col("previous").isNull() | (F.col("first") > F.col("previous") + gap)
    starts = active.withColumn("previous", previous).select(
        "ip", F.explode(F.when(opens, F.concat(F.array("first"), "inner")).otherwise(F.col("inner"))).alias("start")
    )
    return starts.groupBy(F.date_format("start", "yyyyMMdd").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("ip").alias("visitors")
    )


def unmatched_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct lines that do not fit the log format, with their number of occurrences."""
    line = F.col(line_col)
    return (
        raw.where(~F.coalesce(line.rlike(LOG_LINE_PATTERN), F.lit(False)))
        .groupBy(line.alias("line"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def busiest_days(logs: DataFrame, k: int = 10) -> DataFrame:
    counts = logs.groupBy("date").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.desc("cnt"), F.asc_nulls_last("date")], k)


def distinct_days(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count_distinct("date").alias("days"))


def _count_ips(df: DataFrame) -> DataFrame:
    return df.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))


def visits_by_browser_and_sex(logs: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """Male and female (log row, profile row) pairs per profile browser.

    Both sides are first reduced per IP (requests per IP; male/female profile counts per IP and
    browser), so the join moves one row per IP instead of one per request, and a hot IP costs a
    single multiplication rather than a fan-out of pairs.
    """
    per_ip = _count_ips(logs)
    profiles = users.groupBy("ip", "browser").agg(
        F.count_if(F.col("sex") == "male").alias("m"),
        F.count_if(F.col("sex") == "female").alias("f"),
    )
    joined = per_ip.join(profiles, "ip")
    result = joined.groupBy("browser").agg(
        F.sum(F.col("requests") * F.col("m")).cast("long").alias("male"),
        F.sum(F.col("requests") * F.col("f")).cast("long").alias("female"),
    )
    return top_k(result, [F.asc_nulls_last("browser")], limit)


def visits_by_age_band(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs, male and female pairs per ten-year age band of the profile, reduced per IP first."""
    per_ip = _count_ips(logs)
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    profiles = users.groupBy("ip", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("p"),
        F.count_if(F.col("sex") == "male").alias("m"),
        F.count_if(F.col("sex") == "female").alias("f"),
    )
    joined = per_ip.join(profiles, "ip")
    return joined.groupBy("age_band").agg(
        F.sum(F.col("requests") * F.col("p")).cast("long").alias("pairs"),
        F.sum(F.col("requests") * F.col("m")).cast("long").alias("male"),
        F.sum(F.col("requests") * F.col("f")).cast("long").alias("female"),
    )


def visits_by_region(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Requests and distinct IPs per region; IPs with no region fall under a NULL region.

    Both sides are reduced per IP first (requests per IP; copies per IP and region), so the join
    carries one row per IP and region, and a repeated region row multiplies instead of fanning out.
    """
    per_ip = _count_ips(logs)
    region_rows = (
        regions.where(F.col("ip").isNotNull()).groupBy("ip", "region").agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = per_ip.join(region_rows, "ip", "left")
    return joined.groupBy("region").agg(
        F.sum(F.col("requests") * F.coalesce(F.col("copies"), F.lit(1))).cast("long").alias("requests"),
        F.count(F.lit(1)).alias("visitors"),
    )


def daily_status_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("date", "http_status").agg(F.count(F.lit(1)).alias("cnt"))


def daily_bytes_served(logs: DataFrame) -> DataFrame:
    return logs.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("page_size").isNull()).alias("missing_size"),
        F.sum(F.col("page_size").cast("long")).alias("bytes"),
    )


def top_requests_per_day(logs: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        logs.where(F.col("date").isNotNull() & F.col("request").isNotNull())
        .groupBy("date", "request")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = top_k_per_group(counts, ["date"], [F.desc("cnt"), F.asc("request")], k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "request", "cnt")


def top_agents(logs: DataFrame, k: int = 20) -> DataFrame:
    counts = logs.where(F.col("user_agent").isNotNull()).groupBy("user_agent").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.desc("cnt"), F.asc("user_agent")], k)


def visitors_per_day(logs: DataFrame, exact: bool = True, rsd: float = 0.05) -> DataFrame:
    """Requests and distinct IPs per day; ``exact=False`` uses a HyperLogLog++ sketch per day."""
    visitors = F.count_distinct("ip") if exact else F.approx_count_distinct("ip", rsd)
    return (
        logs.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("requests"), visitors.alias("visitors"))
    )


def heaviest_ips(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest IPs with their share of all requests that carry an IP."""
    per_ip = _count_ips(logs).withColumnRenamed("requests", "cnt")
    total = per_ip.agg(F.sum("cnt").alias("total"))
    top = top_k(per_ip, [F.desc("cnt"), F.asc("ip")], k)
    # ``total`` is one row: the cross join attaches a scalar, it cannot fan out.
    return (
        top.crossJoin(F.broadcast(total))
        .select("ip", "cnt", (F.col("cnt") / F.col("total")).alias("share"))
        .orderBy(F.desc("cnt"), F.asc("ip"))
    )


def unprofiled_ip_requests(logs: DataFrame, users: DataFrame) -> DataFrame:
    per_ip = _count_ips(logs).withColumnRenamed("requests", "cnt")
    return per_ip.join(users.select("ip").where(F.col("ip").isNotNull()), "ip", "left_anti")


def error_rate_by_day(logs: DataFrame) -> DataFrame:
    return (
        logs.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("http_status") >= 400).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def conflicting_profiles(users: DataFrame) -> DataFrame:
    """IPs with more than one profile row, and how many distinct (browser, sex, age) they carry.

    Rows are first counted per (ip, browser, sex, age); grouping treats NULLs as equal.
    """
    variants = users.groupBy("ip", "browser", "sex", "age").agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("ip")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") > 1)
    )


def daily_agent_share(logs: DataFrame) -> DataFrame:
    """Requests per day and user-agent token, with the token's share of the day's requests.

    Counts are reduced per (day, agent) first, and joined with the totals of the days, so no day
    is gathered in one place.
    """
    counts = (
        logs.where(F.col("date").isNotNull() & F.col("user_agent").isNotNull())
        .groupBy("date", "user_agent")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    days = counts.groupBy("date").agg(F.sum("cnt").alias("total"))
    return counts.join(days, "date").select("date", "user_agent", "cnt", (F.col("cnt") / F.col("total")).alias("share"))


def visitor_retention(logs: DataFrame) -> DataFrame:
    """Per day of a visitor's first request and days since: visitors who came, and their share of the cohort.

    Rows without an IP or a valid calendar day are left out. An IP's distinct days are few, however
    many requests it makes, and are reduced before the shuffle.
    """
    day = F.when(F.col("date").rlike("^[0-9]{8}$"), F.try_to_date(F.col("date"), "yyyyMMdd"))
    seen = logs.select("ip", day.alias("day")).where("ip is not null and day is not null")
    visits = seen.groupBy("ip").agg(F.collect_set("day").alias("all")).select(F.array_min("all").alias("first_day"), F.explode("all").alias("day"))
    counts = visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days")).agg(F.count(F.lit(1)).alias("visitors"))
    cohorts = counts.where("days = 0").select("first_day", F.col("visitors").alias("cohort"))
    return counts.join(cohorts, "first_day").withColumn("share", F.col("visitors") / F.col("cohort"))


def daily_visitor_sketches(logs: DataFrame, precision: int = 14) -> DataFrame:
    """``day, visitors``: a small sketch of the distinct IPs of every valid calendar day.

    Sketches of several days merge into one that counts a visitor once. With ``precision`` 14 a sketch takes at most some
    ten kilobytes, and its error is about 0.7%.
    """
    day = F.when(F.col("date").rlike("^[0-9]{8}$"), F.try_to_date("date", "yyyyMMdd"))
    seen = logs.select(day.alias("day"), "ip").where("day is not null and ip is not null")
    # A sketch passes over empty strings, so it gets hashes.
    return seen.groupBy("day").agg(F.hll_sketch_agg(F.xxhash64("ip"), precision).alias("visitors"))


def active_visitors(sketches: DataFrame, periods: dict[str, int]) -> DataFrame:
    """Per day of ``sketches``, the distinct visitors of the periods that end with it; ``periods`` gives days by column.

    Every day's sketch is sent to the days whose period it lies in, and only sketches are read.
    """
    longest = max(periods.values())
    ahead = F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("ahead")
    sent = sketches.select("day", "visitors", ahead).select(F.date_add("day", "ahead").alias("day"), "ahead", "visitors")
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < days, F.col("visitors")), F.lit(True))).alias(name)
        for name, days in periods.items()
    ]
    return sent.groupBy("day").agg(F.min("ahead").alias("nearest"), *merged).where("nearest = 0").drop("nearest")
