"""Star schemas and election analytics on PySpark."""

from ballotstar.model import Office, PoliticalLevel, RegionalLevel
from ballotstar.operators.dimensions import Dimension, Star
from ballotstar.plans.warehouse import merge_into_star, store_star
from ballotstar.session import build_session, local_session
from ballotstar.sources.store import Store

__all__ = [
    "Dimension",
    "Office",
    "PoliticalLevel",
    "RegionalLevel",
    "Star",
    "Store",
    "build_session",
    "local_session",
    "merge_into_star",
    "store_star",
]
