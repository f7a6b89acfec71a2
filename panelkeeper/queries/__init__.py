"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the vendor's tables and a warehouse, either in the ``warehouse`` subdirectory
or as flat snapshot tables. Queries never modify it: those that run a job use a working copy in
the session's shared checkpoint directory. Time-dependent queries also take a ``scope``.
"""
