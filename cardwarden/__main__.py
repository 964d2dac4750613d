"""CLI entry point for ``python -m cardwarden`` and ``spark-submit``."""

from cardwarden.cli import main

if __name__ == "__main__":
    main()
