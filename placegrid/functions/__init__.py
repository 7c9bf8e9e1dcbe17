"""Column expressions for coordinates, geometry, tags and names.

Building an expression takes one JVM call per operator, so large expressions are memoized with ``functools.cache``.
They reference columns by name and hold no data.
"""
