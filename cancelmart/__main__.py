"""Entry point for `python -m cancelmart` and spark-submit."""

import sys

from cancelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
