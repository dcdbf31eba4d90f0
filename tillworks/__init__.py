"""Ingest a retail chain's paginated JSON API into keyed tables and build reports with Spark."""

from tillworks.plans.ingest import import_tables, ingest
from tillworks.session import session_builder
from tillworks.sources.endpoints import SHOP_ENDPOINTS, Discovery, Endpoint
from tillworks.sources.http import Service, extract
from tillworks.sources.inputs import Shop
from tillworks.sources.pages import PageArchive

__all__ = [
    "SHOP_ENDPOINTS",
    "Discovery",
    "Endpoint",
    "PageArchive",
    "Service",
    "Shop",
    "extract",
    "import_tables",
    "ingest",
    "session_builder",
]
