"""SQL expressions for node records: attribute defaults, record equality and visit outcomes."""

from walkmatch.schemas import NODE

# SQL default values for null attributes. All other attributes stay null.
ATTRIBUTE_DEFAULTS = {"current_depth": "1", "valuable": "false"}


def attribute_with_default_sql(name: str, value_sql: str | None = None) -> str:
    """Return SQL for attribute ``name`` with its default applied.

    ``value_sql`` is the source expression and defaults to the column ``name``.
    """
    value_sql = value_sql or name
    return (
        f"coalesce({value_sql}, {ATTRIBUTE_DEFAULTS[name]})"
        if name in ATTRIBUTE_DEFAULTS
        else value_sql
    )


def record_sql(prefix: str = "") -> str:
    """Return SQL for a full node record as a struct, with defaults applied.

    Two structs are equal if all fields are, with null equal to null and NaN equal to NaN.
    """
    fields = ", ".join(
        f"'{name}', {attribute_with_default_sql(name, prefix + name)}"
        for name in NODE.names
    )
    return f"named_struct({fields})"


def outcome_sql(match_id: str, is_valuable: str, on_watchlist: str) -> str:
    """Return SQL that classifies the outcome of a visit. Null flags are treated as false.

    Args:
        match_id: the id of the baseline machine matched to the visited machine, or null.
        is_valuable: whether the visited machine is flagged as valuable.
        on_watchlist: whether the matched machine is on the watchlist.
    """
    return f"""CASE WHEN {match_id} IS NULL THEN 'no_match'
                    WHEN {is_valuable} IS NOT TRUE THEN 'not_valuable'
                    WHEN {on_watchlist} THEN 'success'
                    ELSE 'failure' END"""
