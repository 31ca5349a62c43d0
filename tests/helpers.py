"""Small hand-built tables for tests, written as the landed Parquet layout."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal
from pyspark.sql import types as T

# Condition categories, hierarchy pairs and Community weights of a small
# public CMS-HCC subset, enough for the hand-computed cases below.
CROSSWALK = [
    ("0389", 2), ("1970", 7), ("1629", 8), ("185", 10), ("25040", 15), ("25060", 16),
    ("25000", 19), ("4280", 80), ("41071", 81), ("4111", 82), ("4139", 83), ("496", 108),
    ("5070", 111), ("481", 112), ("V4511", 130), ("5856", 131),
]
HIERARCHY = [(7, 8), (7, 10), (8, 10), (15, 16), (15, 19), (16, 19), (81, 82), (81, 83), (82, 83), (111, 112), (130, 131)]
CATEGORY_WEIGHTS = {
    2: "0.759", 7: "2.276", 8: "1.053", 10: "0.208", 15: "0.508", 16: "0.408", 19: "0.162",
    80: "0.410", 81: "0.359", 82: "0.284", 83: "0.244", 108: "0.399", 111: "0.703",
    112: "0.249", 130: "1.349", 131: "0.368",
}
CELL_WEIGHTS = {
    "F": ["0.187", "0.206", "0.275", "0.333", "0.411", "0.299", "0.368", "0.457", "0.544", "0.637", "0.761", "0.771"],
    "M": ["0.120", "0.164", "0.217", "0.249", "0.389", "0.328", "0.413", "0.517", "0.597", "0.692", "0.834", "0.980"],
}
BANDS = ["0_34", "35_44", "45_54", "55_59", "60_64", "65_69", "70_74", "75_79", "80_84", "85_89", "90_94", "95_GT"]
