"""Dealer network analytics on Spark: KPIs, profiles, visit records and visit briefs."""

from channelkpi.config import Period, Run
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store

__all__ = ["Categories", "Inputs", "Keys", "Period", "Run", "Store"]
