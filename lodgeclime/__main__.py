"""Entry point for `python -m lodgeclime` and for `spark-submit`."""

from lodgeclime.cli import main

if __name__ == "__main__":
    main()
