"""Model steps: exact medians, seeded split, encoding, metrics, report and quality."""

import math
import random

import numpy as np
import pytest
from wardlake.operators.selection import exact_medians, kth_values, long_values


def test_median_of_even_count_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_medians(df, ["x"]) == {"x": 2.5}


def test_kth_values_match_sorting(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.random() * 100, float(rng.randint(0, 5)), -3.25]) for _ in range(500)]
    values += [42.0] * 200  # one value holding a large share of the rows
    df = spark.createDataFrame([(v,) for v in values], "x double")
    long = long_values(df, ["x"])
    ranks = [0, 1, 250, 349, 350, 699]
    got = kth_values(long, {"x": ranks})
    ordered = sorted(values)
    assert [got[("x", k)] for k in ranks] == [ordered[k] for k in ranks]
