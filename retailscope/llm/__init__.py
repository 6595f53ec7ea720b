"""Operators for preparing text corpora: tokenizing, deduplication, quality
and toxicity scoring, decontamination, personal data and page extraction."""

import sys

from pyspark import cloudpickle

# The Python functions of this package travel to the executors with their
# code, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
