"""CLI entry point for ``python -m stockcast`` and ``spark-submit``."""

import sys

from stockcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
