"""A merge-on-read table with one current row per key, updated by appending only changed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.grouping import max_row_per_key
from tillworks.sources.warehouse import Warehouse

REMOVED_COLUMN = "_removed"
_REVISION_COLUMN = "_revision"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base snapshot (revision 0) plus incremental revisions. Reads use the latest row per key.

    After ``max_revisions`` revisions, the table is compacted into a new base to keep reads cheap.
    """

    warehouse: Warehouse
    name: str
    key: str
    max_revisions: int = 20

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def read(self) -> DataFrame:
        """Return the current rows. The base snapshot isn't shuffled if the revisions are small."""
        df = self.warehouse.read(self.name)
        if len(self.warehouse.folders(self.name)) > 1:
            value_columns = [
                column
                for column in df.columns
                if column not in (self.key, _REVISION_COLUMN)
            ]
            changes = df.filter(f"{_REVISION_COLUMN} > 0")
            latest_changes = max_row_per_key(
                changes, self.key, [_REVISION_COLUMN, *value_columns]
            )
            unchanged = df.filter(f"{_REVISION_COLUMN} = 0").join(
                latest_changes.selectExpr(f"{self.key} AS _revised"),
                F.expr(f"{self.key} <=> _revised"),
                "left_anti",
            )
            df = unchanged.unionByName(latest_changes.filter(f"NOT {REMOVED_COLUMN}"))
        return df.drop(_REVISION_COLUMN, REMOVED_COLUMN)

    def revise(self, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have one row per key. This operation is idempotent.

        If ``REMOVED_COLUMN`` is present, the keys for which it is true are deleted.
        """
        revision = len(self.warehouse.folders(self.name))
        if revision == 0:
            self._replace(changes)
            return
        self.warehouse.append(self.name, _with_revision_columns(changes, revision))
        if revision >= self.max_revisions:
            self._replace(self.read())

    def _replace(self, df: DataFrame) -> None:
        self.warehouse.replace(
            self.name, _with_revision_columns(df, 0).filter(f"NOT {REMOVED_COLUMN}")
        )


def _with_revision_columns(df: DataFrame, revision: int) -> DataFrame:
    is_removed = F.col(REMOVED_COLUMN) if REMOVED_COLUMN in df.columns else F.lit(False)
    return df.withColumns(
        {REMOVED_COLUMN: is_removed, _REVISION_COLUMN: F.lit(revision)}
    )
