"""Entry point for the corpus CLI, also used as the `spark-submit` script."""

from ordermill.llm.cli import main

main()
