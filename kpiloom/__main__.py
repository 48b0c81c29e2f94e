"""CLI entry point for ``python -m kpiloom`` and ``spark-submit``."""

import sys

from kpiloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
