"""Entry point for `python -m spintally` and `spark-submit`."""

import sys

from spintally.cli import main

if __name__ == "__main__":
    sys.exit(main())
