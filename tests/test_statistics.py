"""Check significance tests, sketches, samples and metrics against brute force and known values."""

import math

import numpy as np
import pandas as pd
import pytest

from payweir.operators import evaluation
from payweir.plans import sql
from payweir.sources.tables import create_local_dataframe

SCORES_AND_LABELS = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]


def test_leaderboard_matches_known_metrics_and_breaks_ties(spark):
    rows = [
        (name, *pair)
        for name in ("aardvark", "boosting", "forest")
        for pair in SCORES_AND_LABELS
    ]
    df = create_local_dataframe(
        spark, rows, "model_name string, fraud_prob double, isfraud int"
    )
    (best,) = evaluation.build_leaderboard(df).where("is_best").collect()
    assert best.model_name == "forest"
    assert (best.roc_auc, best.average_precision) == pytest.approx(
        (6.5 / 9, 0.755556), abs=1e-6
    )
    assert (best.precision, best.recall, best.false_positive_rate) == (
        2 / 3,
        2 / 3,
        1 / 3,
    )
