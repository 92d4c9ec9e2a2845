"""Calibrations and predictive models, each fitted by aggregating over its full training set."""
