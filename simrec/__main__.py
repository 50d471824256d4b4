"""Run a job with ``python -m simrec`` or ``spark-submit``."""

from simrec.cli import main

if __name__ == "__main__":
    main()
