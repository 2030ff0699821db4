"""A Parquet table with atomic commits, giving readers a consistent snapshot while a stream updates it.

The table consists of named partitions (``part``), each rotating through a fixed number of directory
slots (``turn``). A commit writes the affected partitions to their next slots, then writes a manifest
listing every partition's current slot. Readers use the latest complete manifest, so they never see
a partial commit, and their files remain valid for the next ``TURNS - 1`` commits. Manifests rotate
too, so storage does not grow with the number of commits.
"""

from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.frames.typed import create_df_from_rows
from tripflow.schemas import Schema, to_ddl
from tripflow.sources.sinks import overwrite_table, replace_partitions
from tripflow.sources.storage import join_path, is_write_complete, glob_paths
from tripflow.sources.tables import read_parquet

TURNS = 3
# Tombstone flag. Flagged rows are retained for the writer but hidden from readers.
DELETED = "is_deleted"

_MANIFEST = {"parts": "array<string>", "turns": "array<int>"}


class SnapshotTable:
    """A versioned table in a directory, supporting a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Cache the manifest: it is immutable per version, and reading it triggers a Spark job.
        self._turns = lru_cache(maxsize=1)(self._read_turns)

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if there is none."""
        paths = glob_paths(
            self.spark, join_path(self.folder, "manifests"), "*/version=*"
        )
        versions = sorted(
            (int(path.rpartition("=")[2]) for path in paths), reverse=True
        )
        return next(
            (
                v
                for v in versions
                if is_write_complete(self.spark, self._manifest_dir(v))
            ),
            -1,
        )

    def parts(self) -> set[str]:
        """Return the partition names in the current snapshot."""
        return set(self._turns(self.version()))

    def read(self, schema: Schema) -> DataFrame:
        """Read the current snapshot without tombstones. It is empty before the first commit."""
        rows = self.read_parts({**schema, DELETED: "boolean"})
        return rows.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)

    def read_parts(
        self, schema: Schema, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), including tombstones."""
        paths = [
            join_path(self.folder, "rows", f"part={part}", f"turn={slot}")
            for part, slot in self._turns(self.version()).items()
            if parts is None or part in parts
        ]
        if not paths:
            return create_df_from_rows(self.spark, [], schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def publish(self, rows: DataFrame, parts: Collection[str] | None = None) -> None:
        """Commit a new version that replaces the partitions present in ``rows``.

        The ``part`` column holds each row's partition name, made of letters, digits and dashes.
        ``parts`` must list exactly those names. If omitted, they are collected during the write.
        """
        version = self.version()
        slots = self._turns(version)
        next_slots = {part: (slot + 1) % TURNS for part, slot in slots.items()}
        rebalanced_df = rows.hint("rebalance", "part")
        if parts is None:
            observation = Observation()
            part_names = F.collect_set(F.struct("part")).alias("names")
            self._write(rebalanced_df.observe(observation, part_names), next_slots)
            parts = [row.part for row in observation.get["names"]]
        elif parts:
            self._write(
                rebalanced_df,
                {part: next_slots[part] for part in parts if part in next_slots},
            )
        slots = slots | {part: next_slots.get(part, 0) for part in parts}
        manifest = create_df_from_rows(
            self.spark, [(list(slots), list(slots.values()))], _MANIFEST
        )
        versioned_manifest = manifest.withColumn("version", F.lit(version + 1))
        overwrite_table(
            versioned_manifest, self._manifest_dir(version + 1), ["version"]
        )

    def _write(self, rows: DataFrame, turns: dict[str, int]) -> None:
        """Write each partition to its slot in ``turns``, defaulting to slot 0."""
        parts_by_slot = (
            [part for part in turns if turns[part] == slot] for slot in range(TURNS)
        )
        slot_exprs = (
            F.when(F.col("part").isin(parts), slot)
            for slot, parts in enumerate(parts_by_slot)
        )
        output_df = rows.withColumn("turn", F.coalesce(*slot_exprs, F.lit(0)))
        replace_partitions(output_df, join_path(self.folder, "rows"), ["part", "turn"])

    def _read_turns(self, version: int) -> dict[str, int]:
        if version < 0:
            return {}
        return dict(
            zip(
                *read_parquet(
                    self.spark, self._manifest_dir(version), _MANIFEST
                ).first()
            )
        )

    def _manifest_dir(self, version: int) -> str:
        return join_path(self.folder, "manifests", str(version % TURNS))
