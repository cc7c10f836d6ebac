"""Query entry points: each takes a Spark session and a landing directory, and returns a DataFrame.

Queries compute all their dependencies from the landed files. Those that persist data also accept
``lake_dir``, which defaults to a scratch lakehouse in the cluster's checkpoint directory.
"""
