"""Stored tables while several runs write at once, on rows made up for the tests."""

from concurrent.futures import ThreadPoolExecutor

from cellarflow.plans import jobs, reports


def numbers(spark, n):
    return spark.range(n).withColumnRenamed("id", "n")


def test_jobs_at_the_same_time(spark, sf0001, odd):
    work = [lambda data=data, job=job: sorted(map(str, job(spark, data).collect())) for data in (sf0001, odd) for job in (jobs.quarantine_invalid_sales, reports.channel_scd2_history)]
    alone = [job() for job in work]
    with ThreadPoolExecutor(len(work)) as pool:
        together = [*pool.map(lambda job: job(), work)]
    assert together == alone
