"""Analytics for live football matches and their audiences, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
tables and topics, ``streaming`` the streaming jobs, ``models`` the fitted models, and ``plans``
the ready-to-run jobs that combine them to process a directory of input tables.
"""

__version__ = "0.1.0"
