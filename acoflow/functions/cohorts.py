"""Cohort (Medicare enrollment type) vocabulary and label mapping.

Report rows name cohorts in varied case and spelling. A label is compared
after upper-casing and trimming outer spaces; inner spaces and punctuation
must match. The four payment cohorts are always handled in COHORTS order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four payment cohorts, in their fixed reporting order.
COHORTS = ["esrd", "disabled", "aged_dual", "aged_non_dual"]

# Row label (upper-cased, trimmed) -> (cohort key, display label, sort order).
LABEL_COHORTS = [
    ("ESRD", "esrd", "ESRD", 1),
    ("END STAGE RENAL DISEASE", "esrd", "ESRD", 1),
    ("DISABLED", "disabled", "Disabled", 2),
    ("AGED/DUAL", "aged_dual", "Aged/Dual", 3),
    ("AGED/NON-DUAL", "aged_non_dual", "Aged/Non-Dual", 4),
    ("AGED/DISABLED", "aged_disabled", "Aged/Disabled", 5),
    ("TOTAL", "total", "Total", 9),
]
TOTAL = ("total", "Total", 9)
UNMAPPED = ("unmapped", "Unmapped", 99)

# Assignment-list enrollment flag -> cohort.
FLAG_COHORTS = {1: "esrd", 2: "disabled", 3: "aged_dual", 4: "aged_non_dual"}


def label_key(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def cohort_of_label(row_label, section_label=None, with_total_fallback: bool = True,
                    part: int = 0, unmapped=UNMAPPED[0]) -> Column:
    """Cohort key (part 0), display label (1) or sort order (2) of a row label.

    Without a vocabulary match the cohort is 'total' when the row label equals
    the section label exactly (both present, fallback enabled), else unmapped.
    """
    key = label_key(row_label)
    out = None
    for text, *values in LABEL_COHORTS:
        v = F.lit(values[part])
        out = F.when(key == text, v) if out is None else out.when(key == text, v)
    rl = F.col(row_label) if isinstance(row_label, str) else row_label
    if with_total_fallback and section_label is not None:
        sl = F.col(section_label) if isinstance(section_label, str) else section_label
        out = out.when(rl.isNotNull() & sl.isNotNull() & (rl == sl), F.lit(TOTAL[part]))
    fallback = UNMAPPED[part] if part else unmapped
    return out.otherwise(F.lit(fallback))


def flag_cohort(c) -> Column:
    """Assignment-list enroll flag 1-4 as a cohort; anything else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for flag, cohort in FLAG_COHORTS.items():
        out = F.when(col == flag, F.lit(cohort)) if out is None else out.when(col == flag, F.lit(cohort))
    return out
