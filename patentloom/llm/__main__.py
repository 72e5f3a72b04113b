"""CLI entry point for the corpus jobs: ``python -m patentloom.llm list | describe JOB | run JOB --data DIR``."""

from patentloom.cli import main
from patentloom.llm import jobs

main(subjects={"corpus": {name: getattr(jobs, name) for name in jobs.__all__}})
