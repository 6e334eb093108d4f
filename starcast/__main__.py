"""CLI entry point for `python -m starcast` and spark-submit."""

from starcast.cli import main

if __name__ == "__main__":
    main()
