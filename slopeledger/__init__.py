"""Billing, inventory, audit and analytics jobs for a chain of equipment rental stores."""

from slopeledger.session import build_session
from slopeledger.sources.database import Database, open_database
from slopeledger.sources.outputs import OutputFolder

__all__ = ["Database", "OutputFolder", "build_session", "open_database"]
