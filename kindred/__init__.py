"""kindred: find earlier tickets similar to a new issue, and the answers that resolved them.

The library works on whole tables with Spark DataFrames:

* ``sources``   read the raw exports with declared schemas and store corpus tables safely;
* ``functions`` column expressions (tag removal, content text, JSON body fields, vector checks,
  the offline hashed embedder and lead-sentence summariser);
* ``operators`` relational building blocks (latest versions, answer joins, the blocked exact
  nearest-neighbour join, connected components, clustering cells, supplied-model batching);
* ``plans``     whole jobs: ingest, prepare, build and refresh the corpus, search, feedback, reports;
* ``streaming`` the feedback and search jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Python workers may not have this package on their path; ship its functions with the closures.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
