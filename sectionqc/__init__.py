"""Quality control of imaging-based spatial transcriptomics experiments, on Apache Spark."""

from sectionqc.pipeline import QcPipeline, Request, request_table
from sectionqc.session import build_session
from sectionqc.settings import Settings
from sectionqc.sources.tables import Tables
from sectionqc.sources.tracker import Tracker
from sectionqc.version import __version__

__all__ = [
    "QcPipeline",
    "Request",
    "Settings",
    "Tables",
    "Tracker",
    "__version__",
    "build_session",
    "request_table",
]
