"""Anomaly detection for payment-card transactions, on Spark tables and streams."""

import sys

from pyspark import cloudpickle

from cardwarden.config import Thresholds, Windowing

__all__ = ["Thresholds", "Windowing"]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
