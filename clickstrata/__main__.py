"""CLI entry point for ``python -m clickstrata`` and spark-submit."""

from clickstrata.cli import main

if __name__ == "__main__":
    main()
