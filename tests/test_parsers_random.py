"""Money, date and duration parsing on many generated texts against the Python version.

The texts are made up for the test from awkward pieces: dollar signs, digit groups with
commas and dots, dashes of three kinds, no-break spaces, citation marks, month names in
both cases, hour and minute words.
"""

import math
import random

from pyspark.sql import functions as F

import infobox_python as ref
from kiln.functions import text

PIECES = [
    "\u00a0", "\u2009", "$", "$", "US$", "£", " ", " ", "  ", "1", "12", "123", "4.5", "1,234", "1.234", "1,234,567", "1.234.567",
    "500", " million", " millon", " billion", "Billion", " Million", "-", "–", "—", "-plus", " (1990-91)",
    "[3]", "[12] ", "TBA", "(US)", ", ", "July", "july", "March", "December", " 4", " 11", " 31", ",", " 1990",
    "2001", "/", "-07-", "11", "1990-07-11", "2005/12/30", " hour", " hours", "h", " minutes", "min", "m", " 42",
    "90", "–95", "Minutes", "x", "\n",
]


def texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 9))) for _ in range(n)]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


def test_parsers_agree_with_python_on_generated_texts(spark):
    values = texts(7, 1500) + texts(8, 1500)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = df.select(
        "i",
        text.box_office_dollars(F.col("t")).alias("box"),
        text.budget_dollars(F.col("t")).alias("budget"),
        text.parse_release_date(F.col("t")).alias("date"),
        text.parse_running_minutes(F.col("t")).alias("minutes"),
    ).collect()
    mismatches = []
    for row in got:
        v = values[row.i]
        if not close(row.box, ref.dollars(v)):
            mismatches.append(("box office", v, row.box, ref.dollars(v)))
        if not close(row.budget, ref.dollars(v, budget=True)):
            mismatches.append(("budget", v, row.budget, ref.dollars(v, budget=True)))
        if row.date != ref.release_date(v):
            mismatches.append(("date", v, row.date, ref.release_date(v)))
        if row.minutes != ref.running_minutes(v):
            mismatches.append(("minutes", v, row.minutes, ref.running_minutes(v)))
    assert not mismatches, mismatches[:10]
