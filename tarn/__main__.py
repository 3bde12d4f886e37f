"""CLI entry point. Run `python -m tarn` or pass this file to spark-submit."""

import sys

from tarn.cli import main

if __name__ == "__main__":
    sys.exit(main())
