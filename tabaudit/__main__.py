"""Entry point for ``python -m tabaudit`` and ``spark-submit``."""

import sys

from tabaudit.cli import main

if __name__ == "__main__":
    sys.exit(main())
