"""Entry point for ``python -m gapfolio`` and for ``spark-submit``."""

from gapfolio.cli import main

if __name__ == "__main__":
    main()
