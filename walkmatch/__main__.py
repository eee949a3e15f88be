"""CLI entry point for ``python -m walkmatch`` and ``spark-submit``."""

import sys

from walkmatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
