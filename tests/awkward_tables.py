"""Synthetic edge-case test data with nulls, ties, duplicates, malformed values and skewed keys."""

import json
import random

NAMES = ["Évry"] * 6 + [
    "L'Île",
    "Bourg",
    "Col",
    "Pic",
    "Val",
    "Roc",
    "Zé",
    "zé",
    "\N{FIRE}",
    "ﬁn",
]
MISSPELT = [
    " Évry ",
    "ÉVRY",
    "E\N{COMBINING ACUTE ACCENT}vry",
    "Evry",
    "Évry\t",
    "",
    " ",
    None,
]
STATIONS = [
    "13001001"
] * 9 + "13001002 06001001 6001001 20004001 20005001 99999001".split()
WEATHER = [0.0, 0.0, -0.0, 30.0, 30.5, 31.0]
CODES = ["13001"] * 5 + ["06001", "2A004", "2B005", "20004", "", None]
DEPARTMENTS = ["13"] * 5 + ["6", "06", "2A", "2B", "20", "2", "974", "", None]
JUNK = [None, "", " ", "NaN", "1,2,3", "1e3", "-0", " +3,5 ", "\t1"]
