"""Tables maintained incrementally by Structured Streaming.

Late rows are never dropped, and results do not depend on arrival order or micro-batch
boundaries. State therefore never expires, and should be kept on disk for a large fleet:
use the RocksDB state store, as ``milepost.session`` does.
"""
