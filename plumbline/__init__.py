"""Quality audits of building information models, on Spark."""

from plumbline.plans.audit import Audit
from plumbline.plans.history import History, backfill, retry_failed, run_weekly
from plumbline.rules import Rules
from plumbline.runtime.session import build_session
from plumbline.schemas import SchemaError
from plumbline.sources.inputs import Inputs
from plumbline.sources.tables import Database, DatabaseSource, FolderSource

__all__ = [
    "Audit",
    "Database",
    "DatabaseSource",
    "FolderSource",
    "History",
    "Inputs",
    "Rules",
    "SchemaError",
    "backfill",
    "build_session",
    "retry_failed",
    "run_weekly",
]
