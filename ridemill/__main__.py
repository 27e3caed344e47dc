"""Entry point for `python -m ridemill` and for `spark-submit`."""

import sys

from ridemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
