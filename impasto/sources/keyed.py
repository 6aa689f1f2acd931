"""A merge-on-read Parquet table with one current row per key. Upserts do not rewrite existing files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from impasto.operators.ranking import rank_per_key
from impasto.runtime.folders import Folder, Location
from impasto.runtime.partitions import broadcast_if_small
from impasto.runtime.workspace import checkpoint_with_metrics
from impasto.sources.versions import VersionStore

_FULL_SNAPSHOT = "whole"


class KeyedTable:
    """A table where each upsert appends a version, and reads return the latest row per key by `recency`.

    Upserts are therefore atomic, idempotent and order-independent, and their cost depends only on the
    incoming rows. After `compact_after` upserts, the current rows are compacted into a full snapshot
    that later reads start from. Keys must not be null, a null recency sorts as oldest, and rows with
    the same key and recency are treated as duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        keys: Sequence[str],
        recency: Sequence[str],
        options: Mapping[str, str] | None = None,
        compact_after: int = 64,
    ):
        self.spark = spark
        self.versions = VersionStore(spark, location)
        self.keys = list(keys)
        self.recency = list(recency)
        self.options = options
        self.compact_after = compact_after

    def _parts(self) -> list[Folder]:
        active_versions = []
        for version in self.versions.newest_first():
            active_versions.append(version)
            if version.name.endswith(_FULL_SNAPSHOT):
                break
        return active_versions

    def _rows(self, versions: list[Folder]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been written to {self.versions.folder.uri}"
            )
        return self.spark.read.parquet(*(version.pattern for version in versions))

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        """Return the latest row per key. Only keys are ranked, so wide rows are not shuffled if few are superseded."""
        return self._current()

    def _current(self) -> DataFrame:
        active_versions = self._parts()
        df = self._rows(active_versions)
        if len(active_versions) == 1:
            return df
        df = df.withColumn("_file", expr("_metadata.file_name"))
        ranked_df = rank_per_key(df, self.keys, [*self.recency, "_file"], "_rank")
        superseded_df, metrics = checkpoint_with_metrics(
            ranked_df.filter("_rank > 1").select(*self.keys, "_file"), rows="count(*)"
        )
        current_df = df.join(
            broadcast_if_small(superseded_df, metrics["rows"]),
            [*self.keys, "_file"],
            "left_anti",
        )
        return current_df.select(df.columns[:-1])

    def changes(
        self, incoming_df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the incoming rows that an upsert would make current, so callers can skip processing the rest.

        Only keys are ranked, in one pass, so wide rows are not shuffled if few keys have stale rows and no
        selected row is duplicated. If given, `keys_df` is scanned for that pass instead of `incoming_df`, and
        must hold the key and recency columns of exactly the same rows.
        """
        key, recency = (
            f"struct({', '.join(columns)})" for columns in (self.keys, self.recency)
        )
        combined_df = (incoming_df if keys_df is None else keys_df).selectExpr(
            *self.keys, *self.recency, "false AS _held"
        )
        if active_versions := self._parts():
            combined_df = combined_df.union(
                self._rows(active_versions).selectExpr(
                    *self.keys, *self.recency, "true"
                )
            )
        combined_df = combined_df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in self.keys)
        )
        row_versions_df = combined_df.groupBy(*self.keys, *self.recency).agg(
            expr("max(_held) AS _held"), expr("count_if(NOT _held) AS _new")
        )
        # Select the incoming rows at each key's latest version, unless the table already has that version.
        key_stats_df = row_versions_df.groupBy(self.keys).agg(
            expr(f"max({recency}) AS _newest"),
            expr(f"max_by(IF(_held, 0, _new), {recency}) AS _winners"),
            expr("sum(_new) AS _offered"),
        )
        key_stats_df = key_stats_df.selectExpr(
            f"{key} AS _key", "_newest", "_winners", "_offered > _winners AS _contested"
        )
        key_stats_df, metrics = checkpoint_with_metrics(
            key_stats_df.filter("_contested OR _winners > 1"),
            contested="count_if(_contested)",
            copied="count_if(_winners > 1)",
        )
        conflicts_df = broadcast_if_small(
            key_stats_df.filter("_contested"), metrics["contested"]
        )
        is_stale = expr(f"{key} = _key AND (_winners = 0 OR {recency} < _newest)")
        changes_df = incoming_df.join(conflicts_df, is_stale, "left_anti")
        return changes_df.dropDuplicates(self.keys) if metrics["copied"] else changes_df

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have at most one row per key."""
        self.versions.publish(df, options=self.options)
        if len(self._parts()) > self.compact_after:
            self.versions.publish(
                self._current(), options=self.options, tag=_FULL_SNAPSHOT
            )
