"""Compute project financials from time entries with Spark and sync them to a keyed record store."""

from hourledger.entities import CLIENTS, PROJECTS
from hourledger.operators.financials import roll_up
from hourledger.plans.bucketed_sync import sync_bucketed
from hourledger.plans.run import SyncOptions
from hourledger.plans.sending import plan_send, send_planned
from hourledger.plans.store_sync import sync_live
from hourledger.plans.table_sync import sync_tables
from hourledger.session import build_session
from hourledger.sources.live_store import LiveStore
from hourledger.sources.tables import Tables

__all__ = [
    "CLIENTS",
    "PROJECTS",
    "LiveStore",
    "SyncOptions",
    "Tables",
    "build_session",
    "plan_send",
    "roll_up",
    "send_planned",
    "sync_bucketed",
    "sync_live",
    "sync_tables",
]
