"""Entry point for ``python -m stewardry`` and ``spark-submit``."""

import sys

from stewardry.cli import main

if __name__ == "__main__":
    sys.exit(main())
