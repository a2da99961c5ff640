"""Entry point for ``python -m coachline`` and ``spark-submit``."""

import sys

from coachline.cli import main

if __name__ == "__main__":
    sys.exit(main())
