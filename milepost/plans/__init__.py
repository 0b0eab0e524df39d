"""Predefined queries. Each takes a SparkSession and a fleet data directory and returns a DataFrame.

Queries that wrap a job run it in a scratch directory and return its output. Use
``milepost.jobs`` and ``milepost.streaming`` directly to write to a permanent location.
"""
