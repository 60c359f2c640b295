"""``python -m tickbars`` / ``spark-submit``: run the tick-file to bar-file job."""

from tickbars.plans.files_job import main

main()
