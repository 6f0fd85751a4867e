"""Toxicity models learned from few and from many labels, judged on documents held out from learning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import toxicity
from strata.sources.tables import read_table


def test_extreme_value_law_is_recovered_from_texts_of_very_different_lengths():
    rng = np.random.default_rng(5)
    words = np.concatenate((np.ones(300), rng.integers(20, 100_000, 3000)))
    best = np.maximum(0, -2.0 + 0.3 * np.log(words) + rng.gumbel(0, 0.3, len(words)))
    location, scale = toxicity.extreme_value_law(best, words)
    assert abs(location + 2) < 0.2 and abs(scale - 0.3) < 0.03


@pytest.mark.parametrize("tables,least", [("odd", 0.7), ("sf001", 0.7)])
def test_held_out_labels_are_found(spark, request, tables, least):
    folder = request.getfixturevalue(tables)
    labels = read_table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic")
    judged = (toxicity.score_documents(spark, folder).where("held_out").join(labels, "doc_id")
              .agg(F.sum(F.col("predicted") * F.col("toxic")).alias("hits"),
                   F.sum(F.col("predicted") + F.col("toxic")).alias("marked")).first())
    assert 2 * judged.hits / judged.marked >= least
