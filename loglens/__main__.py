"""Command-line entry point: ``python -m loglens --help``."""

import sys

from loglens.cli import main

if __name__ == "__main__":
    sys.exit(main())
