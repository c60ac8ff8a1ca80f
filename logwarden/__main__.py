"""CLI entry point for ``python -m logwarden`` and ``spark-submit``."""

from logwarden.cli import main

if __name__ == "__main__":
    main()
