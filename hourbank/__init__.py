"""Community time-bank ledger analytics on Spark.

The package turns the raw extracts of a time-bank platform (banks whose members
exchange hours through a double-entry ledger) into per-bank indicators, an
exchange network per bank, a KPI time series and bank cohorts.  Every operator
takes and returns Spark DataFrames; the whole work runs as Spark jobs.

Layout:

* ``sources``   declared table schemas, validated readers, sinks
* ``functions`` Column -> Column helpers (exact rounding, calendar arithmetic)
* ``operators`` the indicators, the network metrics, the KPI series, cohorts
* ``plans``     whole jobs composed from operators, and one callable per query
* ``streaming`` Structured Streaming versions of the ledger-leg consumers
* ``cli``       the command line (``python -m hourbank``)
"""

from hourbank.params import DEFAULT_AGE_REF, DEFAULT_END, DEFAULT_START, RunWindow

__all__ = ["DEFAULT_AGE_REF", "DEFAULT_END", "DEFAULT_START", "RunWindow"]
