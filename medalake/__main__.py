"""Entry point for ``python -m medalake`` and ``spark-submit``."""

import sys

from medalake.cli import main

if __name__ == "__main__":
    sys.exit(main())
