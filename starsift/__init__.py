"""Product review analytics on Apache Spark.

The package provides column expressions in ``functions``, DataFrame transformations in
``operators``, readers and the table store in ``sources``, streaming jobs in ``streaming``, and
ready-to-run jobs over a directory of source tables in ``plans``.
"""
