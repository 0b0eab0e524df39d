"""Licence text and notice detection using only built-in Spark functions."""
