"""Entry point for ``python -m panelkeeper`` and ``spark-submit``."""

import sys

from panelkeeper.cli import main

if __name__ == "__main__":
    sys.exit(main())
