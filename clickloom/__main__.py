"""Entry point for ``python -m clickloom`` and ``spark-submit``."""

import sys

from clickloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
