"""Fixed word lists and labelling rules of the post-trend application."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.text import contains_any

#: The fifteen climate keywords; a post is on topic when its lower-cased text
#: contains any of them as a substring.
CLIMATE_KEYWORDS = [
    "global warming", "pollution", "save earth", "temperature increase",
    "weather change", "climate", "co2", "air quality", "dust",
    "carbondioxide", "greenhouse", "ozone", "methane", "sealevel", "sea level",
]

#: Client-app rules for the lower-cased ``source`` field, tried in order; the
#: first rule with a matching substring names the label.
SOURCE_RULES = [
    (("ipad", "iphone"), "AppleMobile"),
    (("mac",), "AppleMac"),
    (("android",), "Android"),
    (("web",), "Web"),
]
SOURCE_DEFAULT = "Other"


def on_topic(text: Column, keywords: list[str] | None = None) -> Column:
    """Lower-cased ``text`` contains one of ``keywords`` (climate by default)."""
    return contains_any(F.lower(text), keywords or CLIMATE_KEYWORDS)


def source_label(source: Column, rules=None, default: str = SOURCE_DEFAULT) -> Column:
    """First-match label of a client-app source; ``""`` when source is null."""
    lowered = F.lower(source)
    expr = None
    for needles, label in rules or SOURCE_RULES:
        cond = contains_any(lowered, list(needles))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(default)
    return F.when(source.isNull(), F.lit("")).otherwise(expr)
