"""Entry point for ``python -m supplyweave`` and ``spark-submit``."""

import sys

from supplyweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
