"""tidemark: keyed event analytics on Spark DataFrames, in batch and streaming form.

Retail purchase pipelines, trade analytics, currency routing, topic decoding and
incremental database import, written as plain functions from DataFrames to
DataFrames so Catalyst plans them and they run unchanged on a cluster.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions that run in Python workers (grouped and per-partition pandas logic) are pickled with
    # their code, so executors need not have this package installed.
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
