"""NumPy routines that fit the nightly models for one block of one series within a task. NaN marks a missing value."""

import numpy as np

from gridmarket.functions.clock import STEPS_PER_HOUR

_LEVEL_STEPS = 3 * STEPS_PER_HOUR


def fit_profiles(
    history: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's daily profile and recent deviation, given readings indexed by (run, lookback day, slot)."""
    is_weekend = (runs[:, None] + np.arange(-history.shape[1], 1)) % 7 >= 5
    overall_profile = _nan_trimmed_mean(history)

    def fit_day_type_profile(day: int) -> np.ndarray:
        is_same_day_type = is_weekend[:, :-1] == is_weekend[:, [day]]
        return _fill_nan(
            _nan_trimmed_mean(np.where(is_same_day_type[:, :, None], history, np.nan)),
            overall_profile,
        )

    profile = fit_day_type_profile(-1)
    residuals = history[:, -1] - fit_day_type_profile(-2)
    padded = np.pad(profile, ((0, 0), (1, 1)), constant_values=np.nan)
    smoothed = _nan_mean(np.stack([padded[:, :-2], profile, padded[:, 2:]], axis=1))
    deviation = _fill_nan(
        _nan_median(residuals[:, -_LEVEL_STEPS:]),
        _fill_nan(_nan_median(residuals), 0.0),
    )
    return _fill_nan(smoothed, _nan_mean(profile)[:, None]), deviation


def _fill_nan(values: np.ndarray, fallback: np.ndarray | float) -> np.ndarray:
    return np.where(np.isnan(values), fallback, values)


def _nan_count(values: np.ndarray) -> np.ndarray:
    return (~np.isnan(values)).sum(axis=1)


def _nan_mean(values: np.ndarray) -> np.ndarray:
    count = _nan_count(values)
    return np.nansum(values, axis=1) / np.where(count > 0, count, np.nan)


def _nan_trimmed_mean(values: np.ndarray) -> np.ndarray:
    count = _nan_count(values)
    low = np.fmin.reduce(values, axis=1)
    high = np.fmax.reduce(values, axis=1)
    return np.where(
        count > 2,
        (np.nansum(values, axis=1) - low - high) / np.maximum(count - 2, 1),
        (low + high) / 2,
    )


def _nan_median(values: np.ndarray) -> np.ndarray:
    middle_indices = (_nan_count(values)[:, None] - [1, 0]) // 2
    return np.take_along_axis(np.sort(values), middle_indices, axis=1).mean(axis=1)
