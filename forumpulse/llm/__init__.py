"""Operators that turn raw documents and web pages into training data for a language model.

Nothing else in the library imports this package. Each operator selects its required columns before adding
new ones, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies. Task code must reference
# functions directly, not through their module, or the module and all its imports would be serialized too.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
