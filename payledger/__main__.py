"""Entry point for `python -m payledger` and `spark-submit`."""

from payledger.cli import main

raise SystemExit(main())
