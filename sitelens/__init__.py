"""sitelens: profile one country's websites from field and crawl data with Spark.

The library finds the origins that real users visit from only one country (the
base cohort), splits them by detected technology, and reports quality scores,
audit results, paint speed, connection types, page weight, technology use and
web-API adoption for each cohort.  Every job is a DataFrame plan over the seven
source tables; see ``sitelens.sources`` for their schemas.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
