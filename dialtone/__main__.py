"""Entry point for ``python -m dialtone`` and ``spark-submit``."""

import sys

from dialtone.cli import main

if __name__ == "__main__":
    sys.exit(main())
