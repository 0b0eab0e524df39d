"""Job entry points that read from directories or the catalog and publish tables and exports.

Every job is safe to rerun after an interruption. Progress and small results are logged to the
``milepost`` logger.
"""
