"""Run a corpus job from the command line: ``python -m paysieve.llm JOB INPUT_DIR OUTPUT_DIR``."""

from paysieve.cli import main
from paysieve.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
