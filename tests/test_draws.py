"""Draws by number reach every row of large tables, evenly."""

from pyspark.sql import functions as F

from emporia.functions.draws import draw_int


def test_draws_reach_ten_billion_rows(spark):
    drawn = spark.range(20_000).select(draw_int(7, "row", "id", 1, 10_000_000_000).alias("n"))
    least, most, odd, distinct = drawn.agg(F.min("n"), F.max("n"), F.sum(F.col("n") % 2), F.count_distinct("n")).first()
    assert 1 <= least < 10_000_000 and 9_990_000_000 < most <= 10_000_000_000
    assert 9_600 < odd < 10_400 and distinct == 20_000


def test_small_ranges_are_even(spark):
    counts = spark.range(30_000).groupBy(draw_int(7, "die", "id", -1, 4).alias("n")).count().collect()
    assert {r.n for r in counts} == set(range(-1, 5)) and all(4700 < r["count"] < 5300 for r in counts)
