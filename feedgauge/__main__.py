"""Entry script for ``python -m feedgauge`` and ``spark-submit``."""

from feedgauge.cli import main

if __name__ == "__main__":
    main()
