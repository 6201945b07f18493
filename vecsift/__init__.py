"""vecsift: semantic search over story archives as Spark DataFrame jobs.

The package selects and ranks stories from a Parquet item archive, composes
and embeds their text with a pluggable encoder, keeps the vectors in a keyed,
versioned Parquet index that can be upserted, cleared and copied, and answers
whole tables of search requests by exact or cell-pruned approximate
nearest-neighbour search.

Python functions that run inside Spark tasks (encoders, vector scorers) are
shipped to the workers by value, so executors do not need this package on
their import path.
"""

from pyspark import cloudpickle as _cloudpickle

import vecsift as _self

_cloudpickle.register_pickle_by_value(_self)

__all__ = ["__version__"]
__version__ = "0.1.0"
