"""Assemble batches from keyed logs and verify them against their manifests, on Apache Spark."""

import sys

from pyspark import cloudpickle

from waybill.settings import CONSUME_TIMING, JOIN_TIMING, Timing

__all__ = ["CONSUME_TIMING", "JOIN_TIMING", "Timing"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
