from featureyard.cli import main
from featureyard.llm.jobs import JOBS

main(jobs=JOBS)
