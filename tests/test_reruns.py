"""Tests that rerunning jobs leaves the warehouse ledger, tables, models and views intact."""

import pytest
from spindrift.learning import calibration, regimes, steepness
from spindrift.models import queries as models
from spindrift.models.staged_dataset import StagedDataset
from spindrift.plans import queries, views
from tests.rows import values


def test_model_fits_raise_on_non_convergence(spark, mixed_dir):
    dataset = StagedDataset(spark, mixed_dir)
    fit_inputs = {
        calibration.robust_calibration: dataset.scored_pairs,
        regimes.assign_regimes: dataset.observations,
        steepness.learn: steepness.prepare_examples(dataset.observations),
    }
    for fit, training_df in fit_inputs.items():
        with pytest.raises(ArithmeticError, match="did not settle"):
            fit(training_df, max_steps=1)
