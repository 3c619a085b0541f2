"""CLI entry point for ``python -m meterline`` and ``spark-submit``."""

import sys

from meterline.cli import main

if __name__ == "__main__":
    sys.exit(main())
