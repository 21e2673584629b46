"""Predictions for rows from models that never saw them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_fitted(df: DataFrame, key: str, label: str, numbers: list[str], categories: list[str], folds: int = 5) -> DataFrame:
    """``key, label, probability`` that the boolean ``label`` is true, for each row.

    Rows are dealt into ``folds`` by a hash of their key. A logistic regression
    fitted on all other folds predicts each, so no label has a part in its own
    row's probability. Numbers also count squared, so both ends of a range can
    matter. Missing numbers count as 0, missing categories as one of their own.
    A fold without other rows gets 0.5.
    """
    squares = [f"{c}_squared" for c in numbers]
    ready = df.select(
        key, label, F.pmod(F.xxhash64(key), F.lit(folds)).alias("_fold"), F.col(label).cast("double").alias("_label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers],
        *[(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) ** 2).alias(s) for c, s in zip(numbers, squares, strict=True)],
        *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("missing")).alias(c) for c in categories])
    indexed, coded = [f"{c}_index" for c in categories], [f"{c}_code" for c in categories]
    # Features are made from all rows; they hold no labels.
    features = Pipeline(stages=[
        StringIndexer(inputCols=categories, outputCols=indexed, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False),
        VectorAssembler(inputCols=[*numbers, *squares, *coded], outputCol="_features")])
    if ready.isEmpty():
        return df.select(key, label, F.lit(0.5).alias("probability"))
    rows = features.fit(ready).transform(ready).checkpoint()
    found = None
    for fold in range(folds):
        own, others = rows.filter(F.col("_fold") == fold), rows.filter((F.col("_fold") != fold) & F.col("_label").isNotNull())
        if others.isEmpty():
            part = own.select(key, label, F.lit(0.5).alias("probability"))
        else:
            model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chances", regParam=0.001).fit(others)
            # A model that only saw one label has one class.
            chances = vector_to_array("_chances")
            chance = F.when(F.size(chances) > 1, F.try_element_at(chances, F.lit(2))).otherwise(0.0)
            part = model.transform(own).select(key, label, F.round(chance, 6).alias("probability"))
        found = part if found is None else found.unionByName(part)
    return found
