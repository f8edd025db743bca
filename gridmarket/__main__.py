"""CLI entry point for ``python -m gridmarket`` and ``spark-submit``."""

from gridmarket.cli import main

if __name__ == "__main__":
    main()
