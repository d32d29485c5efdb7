"""Entry point for `python -m featureloom` and for `spark-submit`."""

import sys

from featureloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
