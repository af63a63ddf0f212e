"""SQL fragments for registering stored tables in the catalog."""

from collections.abc import Mapping, Sequence

from tillbook.sources.versions import TableOptions

# Metadata columns that a changes table adds to the base table's schema.
DELETED = "_deleted"
COMMIT = "_commit"


def sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str) -> str:
    """Build a quoted, dot-separated SQL identifier, skipping empty parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts if part)


def properties_clause(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def buckets_clause(options: TableOptions) -> str:
    if not options.bucket_by:
        return ""
    return (
        f"CLUSTERED BY ({sql_name(options.bucket_by)}) INTO {options.buckets} BUCKETS"
    )


def latest_state_sql(
    base_table: str,
    changes_table: str,
    columns: Sequence[str],
    key: str,
    max_commit: int,
    join_hint: str = "merge",
) -> str:
    """Build a merge-on-read query that applies changes up to `max_commit` to `base_table`.

    Both tables are bucketed identically, so no shuffle is needed. Null keys never match.
    `join_hint` applies to the anti join that excludes changed keys from the base table. Changes
    are sorted by key hash first, which is faster when keys share a prefix.
    """
    select_list = ", ".join(map(sql_name, columns))
    key = sql_name(key)
    changes_sql = f"(SELECT * FROM {changes_table} WHERE {COMMIT} <= {max_commit})"
    row_number_sql = f"row_number() OVER (PARTITION BY xxhash64({key}), {key} ORDER BY {COMMIT} DESC)"
    return (
        f"SELECT /*+ {join_hint}(_changed) */ {select_list} FROM {base_table}"
        f" LEFT ANTI JOIN {changes_sql} AS _changed USING ({key}) UNION ALL"
        f" SELECT {select_list} FROM (SELECT *, {row_number_sql} AS _place FROM {changes_sql})"
        f" WHERE (_place = 1 OR {key} IS NULL) AND NOT {DELETED}"
    )
