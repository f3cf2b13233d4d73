"""Entry point for ``python -m matinee`` and ``spark-submit``."""

import sys

from matinee.cli import main

if __name__ == "__main__":
    sys.exit(main())
