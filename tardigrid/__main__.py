"""Entry point for ``python -m tardigrid`` and ``spark-submit``."""

from tardigrid.cli import main

if __name__ == "__main__":
    main()
