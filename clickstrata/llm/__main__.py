"""CLI entry point for ``python -m clickstrata.llm`` and spark-submit."""

from clickstrata.llm.cli import main

if __name__ == "__main__":
    main()
