"""DataFrame transformations for fleet data. Thresholds are keyword arguments.

Most are lazy and only build a query plan. Those that choose a strategy based on data size or
checkpoint an intermediate result trigger Spark jobs when called.
"""
