"""What the scores learn from texts that a small sample would miss, on ids made up here."""

import numpy as np

from tidepool.llm import attention, scoring


def test_classes_and_weights_come_from_every_text(spark):
    r = np.random.default_rng(3)
    common = r.integers(0, 200, (40, 2000))
    # Ids from 1000 on follow id 1, those from 2000 on follow id 2, all in the last text only.
    last = np.stack((np.tile([1, 2], 75_000), np.tile([1000, 2000], 75_000) + np.repeat(r.integers(0, 60, 75_000), 2)), axis=1).ravel()
    rows = [(k, True, ids.astype("<u4").tobytes(), ids.size) for k, ids in enumerate([*common, last])]
    texts = spark.createDataFrame(rows, "key long, learn boolean, ids binary, n_tokens long").repartition(3).cache()
    # No text is short enough for a sample of one word.
    shares, model = scoring._fit(texts, sample_words=1, total_words=380_000, steps=5)
    assert (shares.classes[np.unique(last)] != 200).all()
    kinds = shares.classes[last]
    inputs, places, _ = attention.windows(kinds, np.array([0, len(kinds)]))
    fitted, fresh = (attention.log_likelihood(m, inputs, kinds[places])[places >= 0].mean() for m in (model, attention.new_model()))
    assert fitted > fresh + 0.2
