"""CLI entry point: run ``python -m tallybridge`` or pass this file to ``spark-submit``."""

import sys

from tallybridge.cli import main

main(sys.argv[1:])
