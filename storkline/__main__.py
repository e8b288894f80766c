"""Run as `python -m storkline`, or pass this file to spark-submit."""

import sys

from storkline.cli import main

if __name__ == "__main__":
    sys.exit(main())
