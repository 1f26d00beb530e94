from spokeslice.cli import main
from spokeslice.llm import commands

if __name__ == "__main__":
    main(jobs=commands)
