"""Entry point for the corpus jobs. Run with ``python -m citylake.llm`` or pass this script to ``spark-submit``."""

from citylake.llm.cli import main

if __name__ == "__main__":
    main()
