"""Entry point for `python -m searchtide` and for spark-submit."""

import sys

from searchtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
