"""Run a corpus job by name: ``python -m siftline.llm near_duplicates --data /path/to/tables``."""

from siftline.cli import main

if __name__ == "__main__":
    main(modules=["llm.queries"])
