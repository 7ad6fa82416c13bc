"""Business lookups as JVM-side column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Support type by the exact address a ticket was sent to; any other address,
# NULL, other case or padding means an enterprise ticket.
RECIPIENT_TYPES = {
    "support-escalations@desk.example.com": "escalation",
    "escalations@corp.example.net": "escalation",
    "se-support@corp.example.net": "se-support",
    "se-support@desk.example.com": "se-support",
    "support@corp.example.net": "enterprise",
    "support@desk.example.com": "enterprise",
    "cloud-support@desk.example.com": "cloud-professional",
    "cloud-support@corp.example.net": "cloud-professional",
}
DEFAULT_SUPPORT_TYPE = "enterprise"

# Component group: the first LIKE pattern found in the component text
# (case-sensitive, "_" matches any one character); otherwise the component itself.
COMPONENT_GROUPS = [
    ("%broker%", "broker"),
    ("%c3%", "c3"),
    ("%client%", "client"),
    ("%kafka_connect%", "connect"),
    ("%librd%", "librd"),
]

# CRM renewal risk status → sortable label; NULL → "4. N/A"; other values pass.
RENEWAL_RISK_LABELS = {"Red": "1. Red", "Yellow": "2. Yellow", "Green": "3. Green"}
RENEWAL_RISK_MISSING = "4. N/A"

# Ticket statuses that count as not yet solved.
OPEN_STATUSES = ("new", "open", "pending", "hold")
SOLVED_STATUSES = ("solved", "closed")


def lookup(col: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact-match lookup through a literal map; unmatched and NULL give ``default``."""
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.try_element_at(literal_map, col)
    return found if default is None else F.coalesce(found, F.lit(default))


def support_type(recipient: Column, mapping: Mapping[str, str] = RECIPIENT_TYPES,
                 default: str = DEFAULT_SUPPORT_TYPE) -> Column:
    return lookup(recipient, mapping, default)


def component_group(component: Column, patterns: Sequence[tuple[str, str]] = tuple(COMPONENT_GROUPS)) -> Column:
    expr = None
    for pattern, group in patterns:
        expr = (F.when(component.like(pattern), F.lit(group)) if expr is None
                else expr.when(component.like(pattern), F.lit(group)))
    return expr.otherwise(component)


def renewal_risk(status: Column) -> Column:
    return (F.when(status.isNull(), F.lit(RENEWAL_RISK_MISSING))
            .otherwise(F.coalesce(lookup(status, RENEWAL_RISK_LABELS), status)))


def share_pct(part: Column, other: Column) -> Column:
    """100 * part / (part + other); NULL when the total is 0 instead of a division error."""
    total = part + other
    return F.when(total != 0, F.lit(100.0) * part / total)


def month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")
