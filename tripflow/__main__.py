"""CLI entry point for ``python -m tripflow`` and ``spark-submit``."""

import sys

from tripflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
