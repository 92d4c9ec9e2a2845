"""Compare sketches, storm statistics and iterative fits with brute-force results on the same rows."""

import numpy as np
import pandas as pd
import pytest
from spindrift.learning import calibration
from tests.rows import values


def assert_ranks_within(estimates: dict, samples, tolerance: float) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert samples.min() <= estimate <= samples.max()
        assert (samples < estimate).sum() <= (quantile + tolerance) * len(samples) + 1
        assert (samples <= estimate).sum() >= (quantile - tolerance) * len(samples) - 1


@pytest.fixture(scope="module")
def hard_pairs() -> pd.DataFrame:
    """Return forecast/observation pairs likely to break iterative fits, one edge case per station."""
    rng = np.random.default_rng(4)
    forecast = rng.uniform(0.5, 4, 200).round(2)
    spikes = np.pad(1e-6 * 6.0 ** np.arange(12), (0, 188))
    cases = {
        "exact": (forecast, 0.3 + 0.9 * forecast),
        "steady_error": (forecast, forecast + 0.1),
        "one_spike": (forecast, forecast + 0.1 + (np.arange(200) == 7) * 30),
        "endless_spikes": (forecast, forecast + spikes),
        "all_outliers": (forecast, rng.normal(forecast + rng.choice([-6, 5], 200))),
        "two_forecasts": (np.where(np.arange(200) == 0, 9.0, 1.0), forecast),
        "one_forecast": (np.full(200, 1.1), forecast),
        "too_few": (forecast[:29], forecast[:29]),
        "single": (forecast[:1], forecast[1:2]),
    }
    return pd.concat(
        pd.DataFrame(
            {"station_id": name, "wave_height": x, "wvht": y, "error_m": y - x}
        )
        for name, (x, y) in cases.items()
    )


def check_clipped_results(result_df, pairs: pd.DataFrame) -> None:
    expected = []
    for station_id, errors in pairs.groupby("station_id").error_m:
        inliers, rounds = errors.to_numpy(), 0
        while (
            rounds < 10
            and not (
                is_inlier := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
            ).all()
        ):
            inliers, rounds = inliers[is_inlier], rounds + 1
        moments = (
            pytest.approx(x, rel=1e-9, abs=1e-10)
            for x in (inliers.mean(), inliers.std())
        )
        expected.append((station_id, len(errors), len(inliers), rounds, *moments))
    assert values(result_df) == expected


def test_sigma_clipping_edge_cases(spark, hard_pairs):
    result_df = calibration.compute_sigma_clipped_baseline(
        spark.createDataFrame(hard_pairs)
    )
    assert max(values(result_df, "rounds")) == 10
    check_clipped_results(result_df, hard_pairs)


def check_huber_fit(result_df, pairs: pd.DataFrame) -> None:
    def huber_loss(residuals):
        abs_residuals = abs(residuals)
        return np.where(
            abs_residuals <= 0.25, abs_residuals**2 / 2, 0.25 * (abs_residuals - 0.125)
        ).mean()

    groups = pairs.groupby("station_id")
    eligible_groups = {
        s: g for s, g in groups if len(g) >= 30 and g.wave_height.nunique() > 1
    }
    rows = values(result_df)
    assert [row[:2] for row in rows] == [
        (name, len(group)) for name, group in eligible_groups.items()
    ]
    for station_id, _, intercept, slope, mean_loss in rows:
        x = eligible_groups[station_id].wave_height.to_numpy()
        y = eligible_groups[station_id].wvht.to_numpy()
        residuals = np.zeros_like(y)
        for _ in range(2000):
            weights = np.maximum(abs(residuals), 0.25) ** -0.5
            residuals = y - np.polyval(np.polyfit(x, y, 1, w=weights), x)
        assert mean_loss == pytest.approx(
            huber_loss(y - intercept - slope * x), rel=1e-9, abs=1e-12
        )
        assert mean_loss <= huber_loss(residuals) * 1.0001 + 1e-9


def test_robust_calibration_edge_cases(spark, hard_pairs, caplog):
    check_huber_fit(
        calibration.robust_calibration(spark.createDataFrame(hard_pairs)), hard_pairs
    )
    assert "did not settle" not in caplog.text
