"""Run with ``python -m logtally``, or pass this file to spark-submit."""

import sys

from logtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
