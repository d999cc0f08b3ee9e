"""Physical-plan properties the jobs rely on for large inputs."""

import pytest

from dunlin.plans import logs, movies, text


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf_tiny):
    for job in (logs.top_requests_per_day, movies.top_rated_movies_per_genre):
        df = job(spark, sf_tiny)
        df.collect()
        assert "WindowGroupLimit" in plan_of(df)


def test_global_top_k_is_take_ordered(spark, sf_tiny):
    assert "TakeOrderedAndProject" in plan_of(logs.top_agents(spark, sf_tiny))


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = plan_of(movies.movie_rating_stats(spark, sf_tiny))
    assert "ReadSchema: struct<userId:string,movieId:string,rating:string>" in plan


def test_joins_are_fed_per_ip_counts(spark, sf_tiny):
    # the log side reaches the join already reduced to one row per IP
    plan = logs.browser_sex_visits(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [ip" in plan[join_at:]
