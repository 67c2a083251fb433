"""Variant analysis on Spark: from paired-end reads to annotated allele frequencies."""

import sys

from pyspark import cloudpickle

# Serialize the few Python functions that run in tasks by value, so executors need NumPy,
# pandas and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
