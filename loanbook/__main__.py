"""Entry point for ``python -m loanbook`` and ``spark-submit``."""

from loanbook.cli import main

if __name__ == "__main__":
    main()
