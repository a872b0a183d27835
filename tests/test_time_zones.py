"""Reports over spans of days don't depend on the session's time zone."""

from emporia.plans import reports
from tests.compare import normalized


def test_same_rows_in_new_york(spark, sf_small):
    def rows():
        return [normalized(job(spark, sf_small).collect())
                for job in (reports.repeat_purchase_rate, reports.stock_days_of_cover)]

    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
