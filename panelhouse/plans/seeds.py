"""Seed members and the category vocabulary shared by the load jobs."""

from __future__ import annotations

# Category names as published -> warehouse category (exact, case-sensitive).
PUBLISHED_CATEGORIES = {
    "Christians": "Christianity",
    "Muslims": "Islam",
    "Hindus": "Hinduism",
    "Buddhists": "Buddhism",
    "Jews": "Judaism",
    "Folk Religions": "Folk/Indigenous",
    "Other Religions": "Other Religion",
    "Unaffiliated": "Unaffiliated",
}

# Seeded categories: name, family, propagation model, conversion mandate.
RELIGION_SEED = (
    ("Christianity", "Abrahamic", "Universalising", True),
    ("Islam", "Abrahamic", "Universalising", True),
    ("Hinduism", "Dharmic", "Ethnic", False),
    ("Buddhism", "Dharmic", "Syncretic", False),
    ("Folk/Indigenous", "Indigenous", "Ethnic", False),
    ("Judaism", "Abrahamic", "Ethnic", False),
    ("Other Religion", "Other", None, False),
    ("Unaffiliated", "None", None, False),
)

# The roll-up category added by the aggregate-share load.
ANY_RELIGION = ("Any Religion", None, "Aggregate", False)

# Reporting years of the published series and the survey field years.
REPORTING_YEARS = (*range(1900, 2001, 10), 2010, 2015, 2020, 2030, 2050)
SURVEY_YEARS = (1981, 1982, 1984, 1990, 1991, *range(1993, 2015), 2017, 2018, 2019, 2021, 2022)
PROJECTION_YEARS = (2030, 2050)

# Years a wide projection sheet reports.
PROJECTION_SHEET_YEARS = (2010, 2020, 2030, 2050)

# Share-sheet columns of the multi-category sheets -> warehouse category.
MULTI_SHEET_COLUMNS = {
    "christians": "Christianity",
    "jews": "Judaism",
    "muslims": "Islam",
    "hindus": "Hinduism",
    "buddhists": "Buddhism",
    "other_religions": "Other Religion",
    "no_religion": "Unaffiliated",
}

# Single-category share sheets: file kind -> (share column, category).
SINGLE_SHEETS = {
    "christians": ("christians", "Christianity"),
    "muslims": ("muslims", "Islam"),
    "no_religion": ("no_religion", "Unaffiliated"),
}

# Indicator codes -> media fact columns.
INDICATORS = {
    "MD.RAD.P100": "radio_per_100",
    "MD.TVS.P100": "tv_per_100",
    "MD.MOB.P100": "mobile_per_100",
    "MD.NET.PCT": "internet_pct",
}

# Aggregate codes in the published figures that collide with a country code,
# and the code each is stored under instead (NAM is also Namibia).
KEY_FIGURE_RECODES = {"NAM": "XNA"}

# Source labels written to the facts.
SRC_KEY = "pew_key_figures"
SRC_PROJECTIONS = "pew_2015"
SRC_SEED = "pew_2015_seed"
SRC_SHARES = "owid_pew"
SRC_AGGREGATE = "owid_pew_aggregate"
SRC_MULTI = "owid_multi_religion"
SRC_MEDIA = "world_bank"
SRC_SURVEY = "wvs"
