"""Acceptance of proposed spans, learned from all examples."""

from pyspark.sql import functions as F

from wardlake.llm.private_data import FEATURES, _accepted


def test_every_harmless_span_counts(spark):
    """Made-up spans: of those with ten digits 98 of 100 are finds, too few to accept another one."""
    label = F.when(F.col("id") < 9_900, 1.0).when(F.col("id") < 110_100, 0.0)
    digits = F.when(F.col("id").between(10_100, 110_099), 4).otherwise(10)
    proposals = spark.range(110_101).select(
        F.col("id").alias("row"), F.lit("phone").alias("kind"), F.lit(0).alias("begin"), F.lit(10).alias("end"), label.alias("label"),
        *[(digits if name == "digits" else F.lit(0)).alias(name) for name in FEATURES])
    assert _accepted(proposals).count() == 0
    assert [r.row for r in _accepted(proposals.where("label is null or label = 1 or digits = 4")).collect()] == [110_100]
