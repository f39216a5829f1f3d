"""CLI entry point for ``python -m tablecook`` and ``spark-submit``."""

import sys

from tablecook.cli import main

if __name__ == "__main__":
    sys.exit(main())
