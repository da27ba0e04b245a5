"""opsmeter: operational metrics of a data platform, computed with Spark.

The library attaches to each fact row (a usage record, a job run period, a
statement, a lineage event) the dimension versions in force when the event
happened, evaluates named measures by any chosen dimensions, and checks every
join for fan-out, orphans and row-count drift.  All work is expressed as
DataFrame operations so that Catalyst and adaptive execution plan it.
"""

from opsmeter.session import create_session, shared_dir
from opsmeter.sources.tables import Tables

__all__ = ["Tables", "create_session", "shared_dir"]
