"""Campaign response attribution on Spark: attribute product requests to contacts and measure the outcomes."""

from touchmark.config import NamingRule, Product, Settings
from touchmark.errors import FitError, LoadError, ResumeError, SourceError
from touchmark.plans.mart import Mart
from touchmark.plans.report import campaign_response_report
from touchmark.session import build_session
from touchmark.sources.warehouse import Warehouse

__all__ = [
    "FitError",
    "LoadError",
    "Mart",
    "NamingRule",
    "Product",
    "ResumeError",
    "Settings",
    "SourceError",
    "Warehouse",
    "build_session",
    "campaign_response_report",
]
