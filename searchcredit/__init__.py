"""searchcredit: attribute organic web-analytics outcomes to search queries on Spark.

The search export knows queries and clicks but no money; the analytics export
knows sessions and money but no queries. They share only landing page, date and
device, so each (page, date, device) bucket's organic sessions, conversions and
revenue are split among the queries that reached it, weighted by intent, then
scaled back to the page's real totals and rated for confidence.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst prunes columns, pushes the date window into the
scans and plans the shuffles.
"""

from searchcredit.config import AttributionConfig, DateWindow, ECOMMERCE_PRESET
from searchcredit.plans.attribution import keyword_attribution

__all__ = ["AttributionConfig", "DateWindow", "ECOMMERCE_PRESET", "keyword_attribution"]
