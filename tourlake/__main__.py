"""Entry point for ``python -m tourlake`` and ``spark-submit``."""

import sys

from tourlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
