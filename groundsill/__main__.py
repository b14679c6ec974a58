"""CLI entry point for ``python -m groundsill`` and ``spark-submit``."""

from groundsill.cli import main

if __name__ == "__main__":
    main()
