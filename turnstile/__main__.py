"""Entry point for ``python -m turnstile`` and for spark-submit."""

import sys

from turnstile.cli import main

if __name__ == "__main__":
    sys.exit(main())
