"""CLI entry point for `python -m stagewright` and `spark-submit`."""

from stagewright.cli import main

if __name__ == "__main__":
    main()
