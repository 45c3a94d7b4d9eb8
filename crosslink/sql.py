"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each statement reads the landed tables as views named after them; the statements live
beside the code they check.
"""

from __future__ import annotations

from crosslink.functions.text import MATCH_TEXT_SQL
from crosslink.plans.board import EVENT_DEDUP_SQL
from crosslink.plans.listing import FIRST_MARKET_SQL, OPEN_SLIM_SQL

ORACLE_SQL: dict[str, str] = {
    "listing_open_slim": OPEN_SLIM_SQL,
    "board_event_dedup": EVENT_DEDUP_SQL,
    "listing_first_market": FIRST_MARKET_SQL,
    "match_text": MATCH_TEXT_SQL,
}
