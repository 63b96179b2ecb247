"""Click analytics on Spark: KPIs, trends, breakdowns and leaderboards over a click star schema."""

from clickstar.star import Star

__all__ = ["Star"]
__version__ = "0.1.0"
