"""mailsift: spam filtering and text classification for Chinese email, as Spark jobs.

Every public operator is a function from DataFrames to DataFrames.  Models are
tables (word weights, class priors, relay verdicts), so fitting is an
aggregation and scoring is a join.  Cutting text into words, refitting the
lexicon and the steps of logistic regression run NumPy over Arrow batches.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value, so Python workers need not import it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
