"""Run a corpus job by name: ``python -m coachline.llm JOB DATA_DIR [options]``."""

import sys

from coachline.cli import main
from coachline.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
