"""Run a corpus job or report: ``python -m tallymill.llm GROUP COMMAND ARGUMENTS``."""

from tallymill.cli import main
from tallymill.llm.commands import COMMANDS

if __name__ == "__main__":
    main(offered=COMMANDS)
