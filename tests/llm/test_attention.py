"""The attention model on random classes: its probabilities, gradients and memory."""

import tracemalloc

import numpy as np

from tidepool.llm import attention

r = np.random.default_rng(1)
INPUTS = r.integers(0, attention.CLASSES + 1, (128, attention.CONTEXT))
TARGETS = r.integers(0, attention.CLASSES, (128, attention.STEP))


def test_probabilities_of_all_classes_add_up_to_one():
    model = attention.new_model(3)
    total = sum(np.exp(attention.log_likelihood(model, INPUTS, np.full_like(TARGETS, k))) for k in range(attention.CLASSES))
    np.testing.assert_allclose(total, 1, rtol=1e-4)


def test_gradients_lead_downhill():
    model, scored = attention.new_model(3), r.random(TARGETS.shape) < 0.8
    gradients = attention._gradients(model, INPUTS, TARGETS, scored)
    assert gradients.keys() == model.keys()

    def loss(k, step):
        moved = model | {k: model[k] + np.float32(step) * gradients[k]}
        return -attention.log_likelihood(moved, INPUTS, TARGETS)[scored].mean(dtype=float)

    for k, g in gradients.items():
        square = float((g.astype(float) ** 2).sum())
        step = 0.01 / square ** 0.5
        np.testing.assert_allclose((loss(k, step) - loss(k, -step)) / (2 * step), square, rtol=0.05, err_msg=k)


def test_a_step_holds_no_value_for_every_class_of_every_token():
    model, scored = attention.new_model(), np.ones(TARGETS.shape, bool)
    attention._gradients(model, INPUTS, TARGETS, scored)
    tracemalloc.start()
    attention._gradients(model, INPUTS, TARGETS, scored)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The layers take about three times as much as one value for every class and token; logits of all classes would add two more.
    assert peak < 4 * TARGETS.size * attention.CLASSES * 4
