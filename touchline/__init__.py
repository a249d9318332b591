"""A match-statistics warehouse on PySpark: ingestion, auditing, reporting, streaming and modelling."""

from touchline.session import build_session
from touchline.sources.store import Store, open_warehouse
from touchline.warehouse import Warehouse

__all__ = ["Store", "Warehouse", "build_session", "open_warehouse"]
