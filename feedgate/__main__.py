"""Entry point for running jobs with `python -m feedgate` or `spark-submit`."""

from feedgate.cli import main

if __name__ == "__main__":
    main()
