"""CLI entry point for ``python -m milepost`` and ``spark-submit``."""

import sys

from milepost.cli import main

sys.exit(main())
