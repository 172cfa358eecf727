"""riskroll: relational feature engineering and boosted-tree scoring for consumer-credit tables on Spark.

The package turns an applicant table plus its loan and payment histories into one wide feature row per
applicant, profiles and validates the raw tables, and trains, evaluates and blends gradient-boosted tree
models under stratified cross-validation. Everything is written as DataFrame transformations, so the same
code runs on a laptop and on a cluster.

Sub-packages:

- ``sources``: table catalogue, declared schemas, file-order positions, ingest and sinks.
- ``functions``: column expressions (NaN handling, signed ratios) and distributed ranking / ROC AUC.
- ``operators``: reusable steps (dictionaries, profiles, rollups, joins, quality checks).
- ``plans``: the named jobs that answer one question each, built from the operators.
- ``streaming``: incremental versions of the history rollups on Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions to Python workers by value, so vectorised UDFs and grouped-map
    # functions run even where the package is not installed on the executors.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
