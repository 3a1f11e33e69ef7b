"""Entry point for ``python -m shelfpulse`` and ``spark-submit``."""

import sys

from shelfpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
