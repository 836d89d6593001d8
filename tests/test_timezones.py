"""Day-based reports use UTC days whatever the session time zone is."""

from pagetables.plans import crawl_jobs


def test_daily_reports_ignore_the_session_time_zone(spark, data_root):
    folder = str(data_root / "sf0.001")
    jobs = [crawl_jobs.late_arrivals, crawl_jobs.watch_crawl_daily]
    in_utc = [sorted(tuple(r) for r in job(spark, folder).collect()) for job in jobs]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = [sorted(tuple(r) for r in job(spark, folder).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == in_utc
