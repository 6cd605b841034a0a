"""Enrichment, reconciliation and monitoring of electronic payments on Spark."""

from payloom.plans.enrichment.records import enrich
from payloom.plans.payments import Payments
from payloom.session import build_session
from payloom.sources.feeds import Feeds

__all__ = ["Feeds", "Payments", "build_session", "enrich"]
