"""gridcast: hourly time-series preparation and forecasting on Spark DataFrames.

The library turns raw, irregular signal events (electricity prices and generation,
weather observations) into regular hourly series, derives model features, trains
per-series, per-horizon forecasting models and publishes the winning forecast.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans the
whole job and the rows stay on the executors.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (model fits, stream batches) are pickled
# with their code, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
