"""CLI entry point for ``python -m citylake`` and ``spark-submit``."""

import sys

from citylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
