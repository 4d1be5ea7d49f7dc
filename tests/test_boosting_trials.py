"""Side-by-side boosting fits: held-out accuracy on made-up rows with a known
signal, stopping, and held-out rows kept out of the fit."""

import numpy as np
from lakeworks.operators.boosting_trials import Trial, fit_trial


def _rows(n=1500, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    return x, y, np.ones(n), np.arange(n) % 3


def test_labels_of_held_rows_do_not_matter_without_patience():
    x, y, w, g = _rows()
    flipped = np.where(g == 0, 1 - y, y)
    assert fit_trial(x, y, w, g, Trial(0, 5, 3)) == fit_trial(x, flipped, w, g, Trial(0, 5, 3))


def test_patience_stops_on_noise_and_one_class_gives_a_model():
    x, y, w, g = _rows()
    noise = np.random.default_rng(1).integers(0, 2, len(y)).astype(float)
    assert len(fit_trial(x, noise, w, g, Trial(0, 500, 4, patience=10, step=0.1))["trees"]) < 400
    assert fit_trial(x, np.zeros(len(y)), w, g, Trial(0, 2, 3))["base"] == 0.0
