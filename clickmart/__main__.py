"""Entry point for `python -m clickmart`."""

import sys

from clickmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
