"""stratus: a Spark-native pipeline and analytics library for hourly weather series.

Raw archive answers land verbatim, are validated and flattened into typed hourly rows,
merged idempotently into a curated table keyed on (city_code, timestamp), caught up per
city from its own latest hour, and summarised into dashboard figures and climate reports.
Every step is a DataFrame transformation; I/O sits at the edges in ``sources``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions the library hands to Python workers (fetch transports, k-means assignment) are
# shipped with their code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
