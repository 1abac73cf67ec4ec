"""Run a job or an analysis: ``python -m tallyhouse --help``."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
