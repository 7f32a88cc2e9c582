"""Entry point for `python -m gangway` and spark-submit."""

from gangway.cli import main

if __name__ == "__main__":
    main()
