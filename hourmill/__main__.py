"""CLI entry point: ``python -m hourmill --help``."""

import sys

from hourmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
