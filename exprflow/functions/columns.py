"""Column expressions shared by every job.

Each function returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of the free-text condition rule (substring search, lower case).
TUMOR_KEYWORDS = ("tumor", "cancer", "pdac", "malignant")
NORMAL_KEYWORDS = ("normal", "adjacent", "healthy")

# Exact synonyms of the standardized condition (compared upper-cased).
TUMOR_SYNONYMS = ("TUMOR", "CANCER", "PDAC")
NORMAL_SYNONYMS = ("NORMAL", "ADJACENT", "HEALTHY")

# Quality-control failure codes, in the order they are reported.
LOW_LIBRARY_SIZE = "LOW_LIBRARY_SIZE"
FEW_GENES_DETECTED = "FEW_GENES_DETECTED"
HIGH_MITO_FRACTION = "HIGH_MITO_FRACTION"
REASON_SEPARATOR = " | "

# Fold-change bucket labels; they contain U+2265 (greater-than or equal to).
STRONG_BUCKET = "STRONG (≥4x)"
MODERATE_BUCKET = "MODERATE (≥2x)"
WEAK_BUCKET = "WEAK (<2x)"

DEFAULT_GENE_LENGTH = 2500.0

# A plain decimal (12, -3, 0.5, .5, 7.) or scientific notation (1.2e3, 4E-2).
# It ends with \z, as $ also matches before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: str | Column) -> Column:
    """Upper-case an identifier, then strip leading and trailing spaces."""
    return F.trim(F.upper(_col(c)))


def is_valid_count(c: str | Column = "raw_count") -> Column:
    """True for a usable count: not NULL, not NaN, finite and not negative.

    Spark orders NaN above every number and +Infinity passes ``>= 0``, so both
    must be excluded explicitly.
    """
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x < F.lit(float("inf")))
        & (x >= F.lit(0.0))
    )


def invalid_count_reason(c: str | Column = "raw_count") -> Column:
    """NULL_COUNT, NOT_FINITE or NEGATIVE for an unusable count, else NULL."""
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit("NULL_COUNT"))
        .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit("NOT_FINITE"))
        .when(x < 0, F.lit("NEGATIVE"))
    )


def is_mitochondrial(c: str | Column = "gene_id") -> Column:
    """True when the identifier, upper-cased, starts with ``MT-``.

    A NULL identifier gives NULL; aggregations treat it as non-mitochondrial.
    """
    return F.upper(_col(c)).startswith("MT-")


def log2_plus1(c: str | Column = "tpm") -> Column:
    """``log2(x + 1)``, the variance-stabilised expression value."""
    return F.log2(_col(c) + F.lit(1.0))


def effective_length(c: str | Column = "gene_length",
                     default: float = DEFAULT_GENE_LENGTH) -> Column:
    """A gene length when it is known and positive, else the default."""
    x = _col(c)
    return F.when(x.isNotNull() & (x > 0), x).otherwise(F.lit(float(default)))


def parse_number(c: str | Column) -> Column:
    """Read text as a double only when it is a plain decimal or scientific number.

    Anything else (empty, ``null``, ``NA``, hexadecimal, ``1d``) gives NULL.
    """
    x = _col(c)
    return F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))


def _limit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def qc_pass(total_counts: Column, detected_genes: Column, mito_fraction: Column,
            min_library_size, min_genes_detected, max_mito_fraction) -> Column:
    """All three limits hold; each limit is inclusive. Limits are numbers or Columns."""
    return (
        (total_counts >= _limit(min_library_size))
        & (detected_genes >= _limit(min_genes_detected))
        & (mito_fraction <= _limit(max_mito_fraction))
    )


def qc_fail_reason(total_counts: Column, detected_genes: Column, mito_fraction: Column,
                   min_library_size, min_genes_detected, max_mito_fraction) -> Column:
    """Failed limits joined by `` | ``; the empty string when all pass."""
    return F.concat_ws(
        REASON_SEPARATOR,
        F.when(total_counts < _limit(min_library_size), F.lit(LOW_LIBRARY_SIZE)),
        F.when(detected_genes < _limit(min_genes_detected), F.lit(FEW_GENES_DETECTED)),
        F.when(mito_fraction > _limit(max_mito_fraction), F.lit(HIGH_MITO_FRACTION)),
    )


def standardize_condition(c: str | Column = "condition") -> Column:
    """Exact synonym match after upper-casing (no trimming); else UNKNOWN."""
    x = F.upper(_col(c))
    return (
        F.when(x.isin(*TUMOR_SYNONYMS), F.lit("TUMOR"))
        .when(x.isin(*NORMAL_SYNONYMS), F.lit("NORMAL"))
        .otherwise(F.lit("UNKNOWN"))
    )


def mentions_any(text: Column, keywords) -> Column:
    """True when the lower-cased text contains any keyword as a substring."""
    lowered = F.lower(text)
    out = F.lit(False)
    for word in keywords:
        out = out | F.coalesce(lowered.contains(word), F.lit(False))
    return out


def condition_from_flags(tumor_hit: Column, normal_hit: Column) -> Column:
    """TUMOR wins over NORMAL; neither gives UNKNOWN."""
    return (
        F.when(tumor_hit, F.lit("TUMOR"))
        .when(normal_hit, F.lit("NORMAL"))
        .otherwise(F.lit("UNKNOWN"))
    )


def infer_condition(*text_cols: str | Column) -> Column:
    """Keyword rule over several text columns joined by spaces, NULLs skipped."""
    text = F.lower(F.concat_ws(" ", *[_col(c) for c in text_cols]))
    return condition_from_flags(mentions_any(text, TUMOR_KEYWORDS),
                                mentions_any(text, NORMAL_KEYWORDS))


def expression_class(c: str | Column = "mean_tpm") -> Column:
    """HIGH (>= 100), MEDIUM (>= 10), LOW (>= 1), else VERY_LOW."""
    x = _col(c)
    return (
        F.when(x >= 100, F.lit("HIGH"))
        .when(x >= 10, F.lit("MEDIUM"))
        .when(x >= 1, F.lit("LOW"))
        .otherwise(F.lit("VERY_LOW"))
    )


def fold_change(case_mean: str | Column = "mean_log2tpm_tumor",
                control_mean: str | Column = "mean_log2tpm_normal") -> Column:
    """Case mean minus control mean of log expression (a difference of mean logs)."""
    return _col(case_mean) - _col(control_mean)


def change_direction(c: str | Column = "log2_fold_change", threshold: float = 0.5) -> Column:
    """UP above the threshold, DOWN below its negative, else UNCHANGED."""
    x = _col(c)
    return (
        F.when(x > threshold, F.lit("UP"))
        .when(x < -threshold, F.lit("DOWN"))
        .otherwise(F.lit("UNCHANGED"))
    )


def change_bucket(c: str | Column = "log2_fold_change") -> Column:
    """Magnitude bucket of a log2 change: STRONG, MODERATE or WEAK."""
    x = F.abs(_col(c))
    return (
        F.when(x >= 2, F.lit(STRONG_BUCKET))
        .when(x >= 1, F.lit(MODERATE_BUCKET))
        .otherwise(F.lit(WEAK_BUCKET))
    )


def rank_key(c: str | Column = "log2_fold_change") -> Column:
    """Absolute change rounded to 9 places, so float noise cannot reorder ties."""
    return F.round(F.abs(_col(c)), 9)


def utc_day(c: str | Column = "loaded_at") -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of a string."""
    return F.btrim(_col(c), F.lit(chars))
