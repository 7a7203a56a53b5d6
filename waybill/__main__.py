"""CLI entry point for `python -m waybill` and `spark-submit waybill/__main__.py`."""

import sys

from waybill.cli import main

sys.exit(main())
