"""Infer a campaign's product from its name and product code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchmark.config import NamingRule
from touchmark.functions.measures import any_of


def infer_product_label(rules: Sequence[NamingRule]) -> Column:
    """Return the label of the first rule that matches ``campaign_nm`` and ``product_cd``.

    Returns null if no rule matches or the campaign name is null. A null code is treated as an empty string.
    """
    name = F.col("campaign_nm")
    name_lower = F.lower(name)
    product_code = F.coalesce("product_cd", F.lit(""))

    def matches_rule(rule: NamingRule) -> Column:
        include_conditions = [
            *(name_lower.contains(text.lower()) for text in rule.name_has),
            *map(name.contains, rule.cased_name_has),
            *map(product_code.contains, rule.code_has),
        ]
        exclude_conditions = [
            *(name_lower.contains(text.lower()) for text in rule.unless_name_has),
            *map(product_code.contains, rule.unless_code_has),
        ]
        return any_of(include_conditions) & ~any_of(exclude_conditions)

    labels = [F.when(matches_rule(rule), rule.label) for rule in rules]
    return F.when(name.isNotNull(), F.coalesce(*labels, F.lit(None).cast("string")))
