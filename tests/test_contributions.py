"""Estimated basket weights and contributions to inflation. All readings are made up, save those of the data folder."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from indexlake.operators.contributions import basket_weights, inflation_contributions
from indexlake.plans import folder

READING = "state string, date date, division string, index double"


def _month(i: int) -> dt.date:
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def _excess(gaps: np.ndarray, weights: np.ndarray) -> float:
    """Bound on how far the squares lie above the least possible: the gain of moving all weight to one division."""
    slope = gaps.T @ gaps @ weights
    return 2 * (weights @ slope - slope.min())


def test_weights_have_the_least_squares():
    rng = np.random.default_rng(5)
    for trial in range(300):
        columns, months = rng.integers(1, 14), rng.integers(24, 193)
        gaps = rng.normal(rng.normal(0, 5, columns), rng.uniform(0.01, 10), (months, columns))
        if trial % 3 == 0:
            gaps[:, -1] = gaps[:, 0]
        if trial % 5 == 0:
            gaps -= (gaps @ rng.dirichlet(np.ones(columns)))[:, None]
        weights = basket_weights(gaps)
        assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
        total = ((gaps @ weights) ** 2).sum()
        assert _excess(gaps, weights) <= max(1e-6 * total, 1e-4)
    assert basket_weights(np.zeros((24, 3))).sum() == pytest.approx(1)


def test_contributions_of_a_known_basket(spark):
    rng = np.random.default_rng(1)
    basket = {"01": 0.5, "04": 0.3, "13": 0.2}
    rows, values = [], {}
    for i in range(40):
        index = {code: 100 + i + float(rng.normal(0, 3)) for code in basket}
        index["overall"] = sum(basket[code] * index[code] for code in basket)
        values[_month(i)] = index
        rows += [(state, _month(i), code, value) for state in ("a", None) for code, value in index.items()]
        rows += [("few", _month(i), code, 1.0) for code in index if i < 23]
        rows += [("zero", _month(i), code, 0.0) for code in index]
    rows += [("a", _month(3), "01", 1234567.8), ("a", _month(4), "01", math.nan), ("a", _month(5), "01", 1.0), ("a", None, "01", 7.0), ("a", _month(6), "99", 7.0)]
    rows += [("a", _month(40), "01", 150.0), ("a", _month(40), "overall", 140.0)]
    found = inflation_contributions(spark.createDataFrame(rows, READING)).toPandas()
    assert set(found["state"]) == {"a", "zero"}
    zero = found[found["state"] == "zero"]
    assert len(zero) == 28 * 3 and zero[["contribution", "yoy_change"]].isna().all(axis=None)
    own = found[found["state"] == "a"]
    assert len(own) == 28 * 3 + 1 and own["date"].max() == _month(40)
    assert own["weight"].tolist() == pytest.approx(own["division"].map(basket).tolist(), abs=1e-6)
    whole = own[own["date"] < _month(40)].groupby("date")
    assert whole["contribution"].sum().tolist() == pytest.approx(whole["yoy_change"].first().tolist(), abs=1e-4)
    now, before = values[_month(20)]["overall"], values[_month(8)]["overall"]
    assert whole["yoy_change"].first()[_month(20)] == pytest.approx((now / before - 1) * 100)


def test_contributions_of_a_folder(spark, small_dir):
    found = inflation_contributions(folder.read_readings(spark, small_dir)).toPandas()
    assert len(found) and not found.duplicated(["state", "date", "division"]).any()
    weights = found.drop_duplicates(["state", "division"]).groupby("state")["weight"].sum()
    assert (weights > 1 - 1e-9).all() and (weights < 1 + 1e-9).all()


def test_readings_are_shuffled_as_months_and_as_states(spark, small_dir):
    found = inflation_contributions(folder.read_readings(spark, small_dir))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
