"""The three fact feeds and their business rules."""

from tillhouse.facts.feed import Feed
from tillhouse.facts.order_items import CORRECTED_ORDER_ITEMS, ORDER_ITEMS
from tillhouse.facts.returns import RETURNS
from tillhouse.facts.shipments import SHIPMENTS

FEEDS = (ORDER_ITEMS, SHIPMENTS, RETURNS)

__all__ = [
    "CORRECTED_ORDER_ITEMS",
    "FEEDS",
    "ORDER_ITEMS",
    "RETURNS",
    "SHIPMENTS",
    "Feed",
]
