"""Ingest, store and analyse a shop's order, inventory and user activity events on Spark."""

from shopwire.model import ACTIVITY, INVENTORY, ORDERS, SPECS, EventSpec
from shopwire.session import build_session, configure

__all__ = [
    "ACTIVITY",
    "INVENTORY",
    "ORDERS",
    "SPECS",
    "EventSpec",
    "build_session",
    "configure",
]
