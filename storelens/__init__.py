"""storelens: analytics and batch jobs for an online store, written as Spark DataFrame plans.

Layout:
    sources     declared table schemas and the table loader
    functions   reusable column expressions (fixed code lookups, text, money, dates, numbering)
    operators   the store's reports, rules and checks as DataFrame -> DataFrame functions
    plans       runnable jobs of (spark, root) that load tables, call operators and write results
    streaming   Structured Streaming forms of the incremental jobs
"""

import sys

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_functions_with_code() -> None:
    """Python functions that run on executors (the text matcher, the allocation's final
    pass) are sent with their code, so executors can run
    them even where this package is not installed."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_functions_with_code()
