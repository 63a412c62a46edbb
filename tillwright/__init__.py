"""Tillwright: a retail profit warehouse on Apache Spark.

Order, customer and product files are ingested (bronze), cleaned into dimensions (silver) and
modelled as an order fact table with a profit aggregate (gold). Every table is validated before it is
published. Start with :func:`tillwright.plans.refresh.refresh` or ``python -m tillwright --help``.
"""

__version__ = "0.1.0"
