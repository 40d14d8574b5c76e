"""Load, aggregate and reconcile daily ad-delivery files on Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
