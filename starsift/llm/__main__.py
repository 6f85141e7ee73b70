"""Apply a corpus operator to the documents in a directory."""

from starsift.cli import build_job_parser, main
from starsift.jobs import get_module_jobs
from starsift.llm import jobs

if __name__ == "__main__":
    main(parser=build_job_parser("starsift.llm", __doc__, get_module_jobs(jobs)))
