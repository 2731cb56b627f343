"""CLI entry point for ``python -m demandcast`` and ``spark-submit``."""

import sys

from demandcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
