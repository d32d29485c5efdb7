"""Entry point for `python -m featureloom.llm` and for `spark-submit`."""

import sys

from featureloom.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
