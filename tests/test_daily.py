"""The daily run, spending a budget and judging further features, on small made-up rows."""

from __future__ import annotations

import json
import random

import pytest

from clickcast.operators.budget import spend
from clickcast.plans import daily, retraining
from clickcast.schema import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA


def _rows(frame, columns=IMPRESSION_COLUMNS):
    return sorted(str(tuple(r)) for r in frame.select(*columns).collect())


def test_a_budget_is_spent_in_order_of_clicks_per_price(spark):
    draw = random.Random(3)
    made = [(n, draw.choice([0.0, 0.5, 1.0, 2.0, 64.0]), draw.randrange(9) / 8) for n in range(500)]
    made += [(n, 1.0, 0.5) for n in range(500, 800)]
    requests = spark.createDataFrame(made, "n long, price double, click_probability double").repartition(7)
    # prices are sums of powers of two, so that no order of adding rounds
    for budget in (0.0, 100.5, 301.0, 1e9):
        found = spend(requests, budget).collect()
        assert len(found) == len(made) and all(r.bid for r in found if r.price == 0)
        paid = sorted((r for r in found if r.price > 0), key=lambda r: (-r.click_probability / r.price, not r.bid))
        bought = sum(r.bid for r in paid)
        assert all(r.bid for r in paid[:bought])
        spent = sum(r.price for r in paid[:bought])
        assert spent <= budget
        if left := paid[bought:]:
            ratio = left[0].click_probability / left[0].price
            ties = [r.price for r in left if r.click_probability / r.price == ratio]
            assert spent + max(ties) > budget
    tenth = sum(price for _, price, _ in made) / 10
    assert 0 < sum(r.price for r in spend(requests, share=0.1).collect() if r.bid) <= tenth
    assert spend(requests.where("false"), share=0.1).count() == 0
    for wrong in ({}, {"budget": 1, "share": 1}, {"budget": -1}):
        with pytest.raises(ValueError, match="budget"):
            spend(requests, **wrong)


def test_only_the_column_that_tells_clicks_apart_gains(spark):
    draw = random.Random(4)
    blank = dict.fromkeys(IMPRESSION_SCHEMA.names)
    made = []
    for n in range(600):
        city = draw.choice(["here", "there", None])
        made.append({
            **blank, "impid": f"{n // 2}", "city": city, "media": draw.choice("ab"), "os": draw.choice(["ios", "android"]),
            "bidfloor": draw.random(), "label": city is None,
        })
    impressions = spark.createDataFrame([*made, {**blank, "city": "here"}], IMPRESSION_SCHEMA)
    found = {r.added_column: r for r in retraining.compare_features(spark, impressions, ["city", "media", "bidfloor"]).collect()}
    assert set(found) == {"none", "city", "media", "bidfloor"}
    assert all(r.rows_scored == 600 and 0 <= r.error <= 1 for r in found.values())
    assert found["none"].gain == 0 and found["city"].gain > 0.1
    assert abs(found["media"].gain) < 0.02 and abs(found["bidfloor"].gain) < 0.02
    for unfit in ("os", "label", "colour"):
        with pytest.raises(ValueError, match=unfit):
            retraining.compare_features(spark, impressions, [unfit])
