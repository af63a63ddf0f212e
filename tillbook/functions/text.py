"""String normalization for IDs and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
BYTE_ORDER_MARK = "\ufeff"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or space-only strings; never null. A tab is not blank."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain `lower` would depend on the host locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def trim_label(text: Column) -> Column:
    """Trim leading and trailing spaces only. Case, tabs and accents remain significant."""
    return F.trim(text)


def normalize_status(text: Column) -> Column:
    """Trim spaces and lowercase the status. Any value is accepted."""
    return lower_case(F.trim(text))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def fold_spelling(text: Column) -> Column:
    """Normalize case, spacing and Unicode composition (NFC) so that variants compare equal."""
    # Spark has no Unicode normalization function but bundles ICU. Only non-ASCII text needs it.
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    normalized = F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)
    return F.trim(F.regexp_replace(lower_case(normalized), "[ \t\u00a0]+", " "))
