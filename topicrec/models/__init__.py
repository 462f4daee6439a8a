"""Topic models, latent factor models, and top-k item retrieval per user."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
