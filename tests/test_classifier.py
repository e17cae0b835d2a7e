"""The bike-buyer classifier: held-out quality and repeatable scores."""

import os

import pytest

from starspark.plans.classifier import train_bike_buyer
from starspark.plans.retail import build_target_mail

DATA_DIR = os.environ.get("TEST_DATA_DIR")


def test_held_out_auc_and_determinism(spark):
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    target = build_target_mail(spark, f"{DATA_DIR}/sf0.01")
    _, auc, scored = train_bike_buyer(target)
    assert auc >= 0.70
    first = {r.customerid: r.probability for r in scored.collect()}
    _, auc2, scored2 = train_bike_buyer(target)
    second = {r.customerid: r.probability for r in scored2.collect()}
    assert auc2 == auc
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 1e-9 for k in first)
    assert all(0.0 <= p <= 1.0 for p in first.values())
