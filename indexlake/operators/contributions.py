"""What drives each state's inflation: contributions of the spending divisions to the all-items change."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlake.functions.scalar import nan_to_null
from indexlake.operators.forecast import month_number

# Spending divisions that make up the basket.
BASKET = tuple(f"{n:02d}" for n in range(1, 14))
MIN_FULL_MONTHS = 24
# No index reaches this; such readings are typing errors.
INDEX_LIMIT = 1_000_000
YEAR = 12
CONTRIBUTIONS = "state string, date date, division string, weight double, contribution double, yoy_change double"


def basket_weights(gaps: np.ndarray) -> np.ndarray:
    """Weights, none negative and summing to 1, whose mix of the columns of ``gaps`` has the least squares.

    Column j holds division j's index less the all-items index, month by month.
    Without the sum as a condition, least squares of the mix plus
    ``(1 - sum) ** 2`` has its optimum at a multiple of the same weights, and
    an active-set search finds that: columns join while they lower the total
    and leave when their weight would turn negative.
    """
    products = gaps.T @ gaps
    products = products / (np.trace(products) / len(products) or 1.0) + 1.0
    weights, used = np.zeros(len(products)), np.zeros(len(products), bool)
    for _ in range(10 * len(products)):
        gain = np.where(used, 0.0, 1.0 - products @ weights)
        if gain.max() <= 1e-12:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros(len(products))
            best[used] = np.linalg.lstsq(products[np.ix_(used, used)], np.ones(used.sum()), rcond=None)[0]
            negative = used & (best <= 0)
            if not negative.any():
                weights = best
                break
            weights += (best - weights) * (weights[negative] / (weights[negative] - best[negative])).min()
            used &= weights > 1e-14
            weights[~used] = 0.0
    return weights / weights.sum()


def _contributions(states: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``CONTRIBUTIONS`` for every state; each holds its ``months`` and their ``indices``, all-items first."""
    for batch in states:
        for state, months, indices in zip(batch["state"], batch["months"], batch["indices"]):
            by_month = np.full((months.max() - months.min() + 1, 1 + len(BASKET)), np.nan)
            by_month[months - months.min()] = np.stack(indices)
            reported = np.flatnonzero(~np.isnan(by_month[:, 1:]).all(axis=0))
            all_items, divisions = by_month[:, :1], by_month[:, 1 + reported]
            gaps = (divisions - all_items)[~np.isnan(divisions - all_items).any(axis=1)]
            if len(gaps) < MIN_FULL_MONTHS or not len(reported):
                continue
            weights = basket_weights(gaps)
            now, before = all_items[YEAR:], all_items[:-YEAR]
            base = np.where(before == 0, np.nan, before)
            contribution = weights * (divisions[YEAR:] - divisions[:-YEAR]) / base * 100
            month, column = np.nonzero(~np.isnan(divisions[YEAR:] + divisions[:-YEAR] + now + before))
            first = np.datetime64("1970-01") + (int(months.min()) + YEAR - 12 * 1970)
            yield pd.DataFrame(
                {
                    "state": state,
                    "date": (first + month).astype("datetime64[s]").astype(object),
                    "division": np.array(BASKET, object)[reported[column]],
                    "weight": weights[column],
                    "contribution": contribution[month, column],
                    "yoy_change": ((now / base - 1) * 100)[month, 0],
                }
            )


def inflation_contributions(readings: DataFrame, all_items: str = "overall") -> DataFrame:
    """Each division's contribution to its state's yearly all-items change, month by month.

    Releases hold no basket weights, so each state's are estimated: constant
    weights with which its divisions come closest to its all-items index over
    the months that have them all. States with fewer than 24 such months are left
    out, and so are readings without a state or month. Of a month's repeated
    readings the greatest index below a million counts. Changes are NULL where
    the all-items index was 0 a year earlier.

    Readings are reduced to one row per month, with a column for each division,
    before they are gathered by state, so a state is one row of bounded size.
    """
    index = nan_to_null("index")
    known = readings.where(F.col("division").isin(all_items, *BASKET) & F.col("state").isNotNull() & F.col("date").isNotNull())
    known = known.where(index < INDEX_LIMIT).groupBy("state", month_number(F.col("date")).cast("int").alias("month"))
    codes = (all_items, *BASKET)
    months = known.agg(*(F.max(F.when(F.col("division") == code, index)).cast("double").alias(f"i{n}") for n, code in enumerate(codes)))
    states = months.groupBy("state").agg(F.collect_list(F.struct("month", F.array(*(f"i{n}" for n in range(len(codes)))).alias("of"))).alias("rows"))
    return states.select("state", F.col("rows.month").alias("months"), F.col("rows.of").alias("indices")).mapInPandas(_contributions, CONTRIBUTIONS)
