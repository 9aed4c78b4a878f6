"""CLI entry point for ``python -m stayscope`` and ``spark-submit``."""

import sys

from stayscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
