"""Apache Spark jobs for a car dealership network's medallion data lake (raw, bronze, silver, gold)."""

from forecourt.functions.crypto import new_key
from forecourt.lake import Lake
from forecourt.plans.bronze import run_bronze
from forecourt.plans.daily import run_daily
from forecourt.plans.layers import run_gold, run_silver
from forecourt.session import build_session

__all__ = [
    "Lake",
    "build_session",
    "new_key",
    "run_bronze",
    "run_daily",
    "run_gold",
    "run_silver",
]
