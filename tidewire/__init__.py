"""tidewire: Spark jobs for a news-feed and click-log delivery system.

The package decodes message topics landed with their broker envelope, computes
feed latency, page views and visitors, running counts and exports, and delivers
results to topics, files, relational databases and catalog tables.  Every job is
a DataFrame transformation that works on a batch read or a stream read alike.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
