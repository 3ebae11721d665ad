"""Region rule sets: label rows by the first matching substring rule.

A rule set is data: an ordered list of ``(label, tests)`` where each test is
``(field, word)``; ``field`` is ``"name"`` (the country name), ``"region"``
(the stored region) or ``"either"``.  Words match case-insensitively as
substrings.  Rows matching no rule get the set's fallback: NULL, a fixed
label, or the raw region.  The seven sets look alike but differ on purpose;
they are kept as separate values so each analysis keeps its own grouping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard region-group labels used by the analyses.
SSA = "Sub-Saharan Africa"
EUR = "Europe"
LAC = "Latin America & Caribbean"
NAM = "North America"
ASP = "Asia-Pacific"
MENA = "Middle East & North Africa"

RAW_REGION = object()  # fallback marker: use the stored region text


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[tuple[str, tuple[tuple[str, str], ...]], ...]
    fallback: object = None  # None, a label string, or RAW_REGION
    description: str = ""


# Standard groups, name-or-region tests; unmatched rows are dropped (NULL).
STANDARD_GROUPS = RuleSet(
    "standard_groups",
    (
        (SSA, (("name", "sub-saharan"), ("region", "africa"))),
        (EUR, (("either", "europe"),)),
        (LAC, (("either", "latin"), ("name", "caribbean"))),
        (NAM, (("either", "north america"),)),
        (ASP, (("either", "asia"), ("region", "pacific"))),
        (MENA, (("either", "middle east"),)),
    ),
    None,
    "six standard groups; unmatched rows are dropped",
)

# Leader groups: the standard groups without the caribbean name test and MENA.
LEADER_GROUPS = RuleSet(
    "leader_groups",
    (
        (SSA, (("name", "sub-saharan"), ("region", "africa"))),
        (EUR, (("either", "europe"),)),
        (LAC, (("either", "latin"),)),
        (NAM, (("either", "north america"),)),
        (ASP, (("either", "asia"), ("region", "pacific"))),
    ),
    None,
    "five groups for the yearly leader; unmatched rows are dropped",
)

# Migration groups: any 'africa' name counts as Sub-Saharan; else raw region.
MIGRATION_GROUPS = RuleSet(
    "migration_groups",
    (
        (SSA, (("name", "africa"), ("region", "africa"))),
        (EUR, (("either", "europe"),)),
        (LAC, (("either", "latin"), ("name", "caribbean"))),
        (NAM, (("either", "north america"),)),
        (ASP, (("either", "asia"), ("region", "pacific"))),
        (MENA, (("either", "middle east"),)),
    ),
    RAW_REGION,
    "standard groups matched on 'africa' names; unmatched keep their raw region",
)

# Dashboard groups: the standard groups with a visible catch-all.
DASHBOARD_GROUPS = RuleSet("dashboard_groups", STANDARD_GROUPS.rules, "Other",
                           "standard groups; unmatched rows go to 'Other'")

# The Middle East goes first, so that "Middle East & North Africa" is not taken for Africa.
MIDDLE_EAST_FIRST_GROUPS = RuleSet(
    "middle_east_first_groups", (STANDARD_GROUPS.rules[-1], *STANDARD_GROUPS.rules[:-1]), "Other",
    "standard groups with the Middle East tested before Africa; unmatched rows go to 'Other'")

# Survey groups: region-only tests with their own labels.
SURVEY_GROUPS = RuleSet(
    "survey_groups",
    (
        ("Western Europe", (("region", "europe"),)),
        ("North America", (("region", "north america"),)),
        ("Sub-Saharan Africa", (("region", "africa"),)),
        ("Latin America", (("region", "latin"), ("region", "caribbean"))),
        ("Middle East & North Africa", (("region", "middle east"), ("region", "north africa"))),
        ("Asia", (("region", "asia"),)),
    ),
    "Other",
    "broad survey regions by region text only",
)

# Validation groups: region-only tests; unmatched keep their raw region.
VALIDATION_GROUPS = RuleSet(
    "validation_groups",
    (
        (SSA, (("region", "africa"),)),
        (EUR, (("region", "europe"),)),
        (LAC, (("region", "latin"), ("region", "caribbean"))),
        (NAM, (("region", "north america"),)),
        (ASP, (("region", "asia"), ("region", "pacific"))),
    ),
    RAW_REGION,
    "region-only groups used by the migration check",
)

# Bloc groups: Africa, Europe and the rest, by region text.
BLOC_GROUPS = RuleSet(
    "bloc_groups",
    (("Africa", (("region", "africa"),)), ("Europe", (("region", "europe"),))),
    "Other",
    "two blocs and the rest",
)

RULE_SETS = (STANDARD_GROUPS, LEADER_GROUPS, MIGRATION_GROUPS, DASHBOARD_GROUPS,
             SURVEY_GROUPS, VALIDATION_GROUPS, BLOC_GROUPS)


def _test(field: str, word: str, name: Column, region: Column) -> Column:
    pattern = f"%{word}%"
    if field == "name":
        return name.ilike(pattern)
    if field == "region":
        return region.ilike(pattern)
    return name.ilike(pattern) | region.ilike(pattern)


def classify(rule_set: RuleSet, name: str | Column = "country_name",
             region: str | Column = "region") -> Column:
    """Label column for ``rule_set``: first matching rule, else the fallback."""
    n = F.col(name) if isinstance(name, str) else name
    r = F.col(region) if isinstance(region, str) else region
    if rule_set.fallback is RAW_REGION:
        out = r
    elif rule_set.fallback is None:
        out = F.lit(None).cast("string")
    else:
        out = F.lit(rule_set.fallback)
    for label, tests in reversed(rule_set.rules):
        cond = F.lit(False)
        for field, word in tests:
            cond = cond | F.coalesce(_test(field, word, n, r), F.lit(False))
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def classify_thresholds(cases: list[tuple[Column, str]], default: str) -> Column:
    """Label by the first true numeric test; NULL comparisons fall through."""
    out = F.lit(default)
    for cond, label in reversed(cases):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(out)
    return out
