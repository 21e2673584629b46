"""Cross-fitted predictions on made-up rows."""

from __future__ import annotations

import random

from starloom.operators.prediction import cross_fitted

SCHEMA = "id long, left boolean, calls long, plan string"


def predict(spark, rows):
    found = cross_fitted(spark.createDataFrame(rows, SCHEMA).repartition(2, "id"), "id", "left", ["calls"], ["plan"], folds=3).collect()
    assert len(found) == len(rows) and all(0 <= r.probability <= 1 for r in found)
    return {r.id: r.probability for r in found}


def test_own_label_has_no_part_in_the_own_probability(spark):
    draw = random.Random(2)
    rows = [(i, draw.random() < (0.8 if i % 10 > 6 else 0.1), i % 10, draw.choice(["a", "b", None])) for i in range(300)]
    before = predict(spark, rows)
    many, few = ([before[r[0]] for r in rows if (r[2] > 6) == side] for side in (True, False))
    assert min(many) > max(few)
    flipped = predict(spark, [(i, left != (i == 17), *rest) for i, left, *rest in rows])
    assert flipped[17] == before[17] and flipped != before


def test_few_rows_get_valid_probabilities(spark):
    assert predict(spark, [(1, True, 3, "a")]) == {1: 0.5}
    predict(spark, [(i, False, None, None) for i in range(5)])
    assert cross_fitted(spark.createDataFrame([], SCHEMA), "id", "left", ["calls"], ["plan"]).count() == 0
