from tillworks.cli import jobs_of, main
from tillworks.llm import jobs

raise SystemExit(main(jobs=jobs_of(jobs)))
