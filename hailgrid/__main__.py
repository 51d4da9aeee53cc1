"""Entry point for ``python -m hailgrid`` and ``spark-submit``."""

import sys

from hailgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
