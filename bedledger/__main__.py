"""CLI entry point: run `python -m bedledger` or pass this file to `spark-submit`."""

import sys

from bedledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
