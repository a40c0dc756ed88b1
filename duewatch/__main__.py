"""Entry point for `python -m duewatch` and for spark-submit."""

from duewatch.cli import main

if __name__ == "__main__":
    main()
