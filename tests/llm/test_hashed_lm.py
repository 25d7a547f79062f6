"""The language model learns from every position of its training texts."""

import numpy as np

from faultlens.llm import hashed_lm as lm


def test_every_position_trains_the_features_before_it(spark):
    texts = [" ".join(f"w{(i * 7 + j * j) % 150}" for j in range(40)) for i in range(10)]
    model, _ = lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    slots = np.concatenate(lm.class_slots(lm.context(*lm.token_codes(texts))))
    assert model.weights[slots].any(axis=1).all()
