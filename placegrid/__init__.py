"""Spark jobs for point-of-interest analytics on large map datasets.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, ``sources`` reads and
writes files, ``streaming`` updates tables from streams, and ``plans`` composes them into end-to-end jobs.
"""

__version__ = "0.1.0"
