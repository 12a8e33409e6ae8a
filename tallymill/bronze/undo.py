"""Undo an accidental delete by restoring rows from the table's earlier versions."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallymill.sources.versioned import VersionedTable

_LOAD_PREFIX = "undo of version "


class UndoError(ValueError):
    """The version is not a delete, or rows that would have to return have expired."""


def undo_delete(table: VersionedTable, version: int) -> None:
    """Append the rows that a delete removed, except those that a later delete would have removed.

    The table ends up as if the delete had never run, and earlier versions are unchanged. Rows
    excluded by a later delete are restored when that delete is also undone; that undo fails if they
    have expired by then. Delete conditions must depend only on the row. Undoing the same delete
    again is a no-op.
    """
    commits = {commit["version"]: commit for commit in table.commits()}
    deletes = {
        v: expr(c["condition"])
        for v, c in commits.items()
        if c["operation"] == "delete"
    }
    if version not in deletes:
        raise UndoError(f"version {version} of {table.location} is not a delete")
    _require_deleted_rows_readable(table, version)
    if any(
        v > version and c["operation"] in ("replace", "rewrite")
        for v, c in commits.items()
    ):
        raise UndoError(
            f"rows were removed without a recorded condition after version {version}"
        )

    load_versions = {commit["load_id"]: v for v, commit in commits.items()}
    undone_at = {v: load_versions.get(f"{_LOAD_PREFIX}{v}", math.inf) for v in deletes}
    if undone_at[version] < math.inf:
        return
    new_version = undone_at[version] = table.version + 1

    def get_active_deletes(deleted_at: int, as_of: int) -> set[int]:
        return {v for v in deletes if deleted_at <= v < as_of < undone_at[v]}

    def get_undos_since(deleted_at: int) -> list[int]:
        return [v for v in undone_at.values() if deleted_at < v < new_version]

    def may_restore(deleted_at: int) -> bool:
        """Return False if all deletes that blocked these rows at some earlier undo still apply."""
        active = get_active_deletes(deleted_at, new_version)
        return not any(
            get_active_deletes(deleted_at, v) <= active
            for v in get_undos_since(deleted_at)
        )

    def matches_active_delete(deleted_at: int, as_of: int) -> Column:
        conditions = (deletes[v] for v in get_active_deletes(deleted_at, as_of))
        return reduce(or_, conditions, lit(False)).eqNullSafe(True)

    def read_restorable(deleted_at: int) -> DataFrame:
        """Read the deleted rows that no earlier undo restored and no active delete matches."""
        _require_deleted_rows_readable(table, deleted_at)
        rows = table.read(deleted_at - 1).filter(deletes[deleted_at])
        for undo_version in get_undos_since(deleted_at):
            rows = rows.filter(matches_active_delete(deleted_at, undo_version))
        return rows.filter(~matches_active_delete(deleted_at, new_version))

    sources = [
        v
        for v in deletes
        if v <= version and undone_at[v] <= new_version and may_restore(v)
    ]
    table.append(
        reduce(DataFrame.union, map(read_restorable, sources)),
        f"{_LOAD_PREFIX}{version}",
    )


def _require_deleted_rows_readable(table: VersionedTable, version: int) -> None:
    if version - 1 not in table.readable_versions:
        raise UndoError(
            f"the rows deleted by version {version} of {table.location} have expired"
        )
