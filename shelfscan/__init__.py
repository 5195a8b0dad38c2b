"""Spark jobs that turn crawled shop pages into clean, normalized, queryable catalogue tables."""

import sys

from pyspark import cloudpickle

from shelfscan.settings import CleaningRules, Quota, SiteLayout

__all__ = ["CleaningRules", "Quota", "SiteLayout"]

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
