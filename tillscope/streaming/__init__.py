"""Structured Streaming jobs that keep the landed facts, the monthly cube with
its KPIs, and the index comparison up to date as uploads arrive.

All of them use ``foreachBatch`` with writes keyed by the micro-batch id, so a
restarted query that replays its last batch overwrites that batch's output
instead of adding it again: nothing is lost or doubled.  An upload's verdict
and comparison always use every row seen so far, whatever batch brought it.
"""

from tillscope.streaming.compare import index_comparison_stream, streamed_comparison
from tillscope.streaming.facts import fact_landing_stream, streamed_facts, streamed_rejects
from tillscope.streaming.monthly import (
    monthly_cube_stream,
    streamed_kpis,
    streamed_monthly_by_category,
)

__all__ = [
    "fact_landing_stream",
    "index_comparison_stream",
    "monthly_cube_stream",
    "streamed_comparison",
    "streamed_facts",
    "streamed_kpis",
    "streamed_monthly_by_category",
    "streamed_rejects",
]
