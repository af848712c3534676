"""``python -m clientele <job> ...``: the same command line as ``clientele/cli.py``."""

from clientele.cli import main

raise SystemExit(main())
