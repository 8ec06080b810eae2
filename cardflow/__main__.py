"""Entry point for ``python -m cardflow`` and ``spark-submit``."""

import sys

from cardflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
