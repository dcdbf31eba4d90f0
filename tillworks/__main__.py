"""Entry point for ``python -m tillworks`` and ``spark-submit``."""

import sys

from tillworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
