"""Entry point for ``python -m touchmark`` and ``spark-submit``."""

import sys

from touchmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
