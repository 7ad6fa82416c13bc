"""Support-desk and CRM analytics on Spark.

Raw extracts of a help desk and a CRM arrive as versioned rows: every change of an
entity adds a row. This package turns them into current snapshots, flattens nested
ticket events and custom fields, appends new audit events from a high-water mark,
and builds the reporting products on top (wide ticket fact, satisfaction trends,
the organization-to-account bridge, organization health and sales coverage).

Every product is a function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst plans, prunes and pushes down; jobs in ``deskcrm.jobs``
write them as tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
