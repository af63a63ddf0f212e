"""Audit and quarantine delivered files that need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.csv_files import check_headers
from tillbook.sources.json_files import CORRUPT_VERDICTS, audit_files
from tillbook.sources.namespace import Namespace

FILE_AUDIT = "file_audit"
QUARANTINED_FILES = "quarantined_files"
DEVIATING_HEADERS = "deviating_headers"


def audit_and_quarantine_files(namespace: Namespace, files_df: DataFrame) -> DataFrame:
    """Store and return the JSON file audit, and quarantine corrupt files with their full content."""
    audit_df = namespace.store(FILE_AUDIT, audit_files(files_df))
    corrupt_df = audit_df.filter(F.col("verdict").isin(*CORRUPT_VERDICTS)).select(
        "file_id", "verdict"
    )
    namespace.overwrite(QUARANTINED_FILES, files_df.join(corrupt_df, "file_id"))
    return audit_df


def record_deviating_headers(namespace: Namespace, files_df: DataFrame) -> None:
    """Store the id and header of each CSV file that the bronze load would misread."""
    nonstandard_df = check_headers(files_df).filter(~F.col("header_standard"))
    namespace.overwrite(DEVIATING_HEADERS, nonstandard_df.select("file_id", "header"))
