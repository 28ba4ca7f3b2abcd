"""Canonical claim types and their assumed costs.

Free-text incident or claim types are lower-cased and stripped, then matched by
the first rule below (substring match).  Missing markers map to ``NoClaim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecast.functions.text import strip_space

NO_CLAIM = "NoClaim"
UNKNOWN = "Unknown"

# Texts (after lower-casing and stripping) that mean "no claim".
NO_CLAIM_MARKERS = ("", "nan", "none", "noclaim")

# Ordered substring rules: (substrings, canonical type).  First match wins.
CLAIM_TYPE_RULES = (
    (("fall",), "falls"),
    (("medication",), "medication errors"),
    (("pressure", "wound"), "wounds / pressure injuries"),
    (("rth", "return", "hospital"), "return-to-hospital (rth) events"),
    (("elop", "wander"), "elopement / wandering"),
    (("altercation", "fight"), "altercations"),
)

# Assumed cost per claim of each canonical type, in dollars.
CLAIM_COSTS = {
    "NoClaim": 0.0,
    "falls": 3500.0,
    "medication errors": 5000.0,
    "wounds / pressure injuries": 4000.0,
    "return-to-hospital (rth) events": 20000.0,
    "elopement / wandering": 2500.0,
    "altercations": 2500.0,
}
# An unrecognised type costs the mean of the known costs weighted 13:10:7:7:5:2
# (falls, medication, wounds, hospital, elopement, altercations): 281000 / 44.
UNKNOWN_COST = 281000.0 / 44.0

RTH_TYPE = "return-to-hospital (rth) events"


def normalize_claim_type(c, rules=CLAIM_TYPE_RULES) -> Column:
    """Map free text to its canonical claim type (see module docstring).

    ``rules`` lists ((substrings in lower case), type); the first match wins.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = F.lower(strip_space(raw))
    expr = F.when(raw.isNull() | text.isin(*NO_CLAIM_MARKERS), F.lit(NO_CLAIM))
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = text.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def claim_cost(canonical_type, costs=CLAIM_COSTS, unknown_cost: float = UNKNOWN_COST) -> Column:
    """Assumed cost of a canonical claim type; types that ``costs`` lacks cost ``unknown_cost``."""
    c = F.col(canonical_type) if isinstance(canonical_type, str) else canonical_type
    pairs = []
    for key, value in costs.items():
        pairs += [F.lit(key), F.lit(float(value))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(float(unknown_cost)))
