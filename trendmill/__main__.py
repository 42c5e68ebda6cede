"""CLI entry point for `python -m trendmill` and spark-submit."""

from trendmill.cli import main

if __name__ == "__main__":
    main()
