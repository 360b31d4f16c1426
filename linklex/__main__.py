"""Entry point for running the CLI with ``python -m linklex`` or ``spark-submit``."""

import sys

from linklex.cli import main

if __name__ == "__main__":
    sys.exit(main())
