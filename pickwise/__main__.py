"""Entry point for `python -m pickwise` and spark-submit."""

from pickwise.cli import main

if __name__ == "__main__":
    main()
