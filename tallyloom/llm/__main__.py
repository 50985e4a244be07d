"""Run a corpus query from the command line: ``python -m tallyloom.llm --help``."""

from tallyloom import llm
from tallyloom.cli import main

if __name__ == "__main__":
    main(packages=[llm])
