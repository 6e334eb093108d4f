"""Rating forecasts on Spark: ingestion, holdout splits, additive models, diagnostics and streaming."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need only numpy, pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
