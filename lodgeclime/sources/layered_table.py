"""A log-structured keyed table whose update cost scales with batch size, not table size.

Each batch is written as a separate layer, and layers are merged on read. The newest layers are
periodically compacted into one. A small commit file lists the active layers, which makes updates
atomic. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from lodgeclime.operators.joins import fits_broadcast, estimate_memory_bytes, sized_join
from lodgeclime.sources import folders

MAX_LAYERS = 12


class _Layer(NamedTuple):
    slot: int
    bytes: int


class LayeredTable:
    """A merge-on-read table. `combine` reduces rows by `keys` and must not depend on batching."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(columns)
        self._keys = list(keys)
        self._combine = combine
        self._commits = folders.NumberedFolderLog(spark, f"{path}/_commits")

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid for only one subsequent update."""
        return self._combined(self._last_commit()["layers"])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, without applying `combine`."""
        self._commit([self._write(df, next(self._free_slots()))])

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch. Streaming callers pass `batch_id` to make retries idempotent."""
        commit = self._last_commit()
        free_slots = self._free_slots()
        if batch_id is not None and batch_id == commit["batch_id"]:
            return
        new_layer = self._write(
            self._combine(batch_df.to(self._schema)), next(free_slots)
        )
        layers = [layer for layer in [*commit["layers"], new_layer] if layer.bytes]
        if len(layers) > MAX_LAYERS:
            # Compact a layer only once newer ones add up to its size, to limit write amplification.
            sizes = [layer.bytes for layer in layers]
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(layers) - 2)
            layers[start:] = [
                self._write(self._combined(layers[start:]), next(free_slots))
            ]
        self._commit(layers, batch_id)

    def _combined(self, layers: list[_Layer]) -> DataFrame:
        base_df = self._rows(layers[:1])
        delta_df = self._rows(layers[1:])
        delta_bytes = sum(layer.bytes for layer in layers[1:])
        if not delta_bytes:
            return base_df
        if not fits_broadcast(delta_bytes):
            return self._combine(base_df.union(delta_df)).select(self._schema.names)
        # Most base rows are unchanged, so broadcast the delta keys to avoid shuffling them.
        unmatched_df, matched_df = (
            sized_join(
                base_df, delta_df.select(self._keys), delta_bytes, self._keys, how
            )
            for how in ("left_anti", "left_semi")
        )
        merged_df = self._combine(matched_df.unionByName(delta_df))
        return unmatched_df.unionByName(merged_df).select(self._schema.names)

    def _rows(self, layers: list[_Layer]) -> DataFrame:
        paths = [f"{self._path}/layer-{layer.slot}" for layer in layers]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, slot: int) -> _Layer:
        observation = Observation()
        df = df.to(self._schema).hint("rebalance")
        observed_df = df.observe(observation, estimate_memory_bytes(df).alias("bytes"))
        observed_df.write.mode("overwrite").parquet(f"{self._path}/layer-{slot}")
        return _Layer(slot, observation.get["bytes"])

    def _free_slots(self) -> Iterator[int]:
        active_slots = {layer.slot for layer in self._last_commit()["layers"]}
        return (slot for slot in count() if slot not in active_slots)

    def _commit(self, layers: list[_Layer], batch_id: int | None = None) -> None:
        metadata = {"batch_id": batch_id, "layers": layers}
        folders.write_json_atomically(
            self._spark, f"{self._commits.add()}/commit.json", metadata
        )
        self._commits.drop_superseded()

    def _last_commit(self) -> dict:
        commit_dir = self._commits.latest_with("commit.json")
        if commit_dir is None:
            return {"batch_id": None, "layers": []}
        metadata = folders.read_note(self._spark, f"{commit_dir}/commit.json")
        if "layers" not in metadata:
            raise ValueError(f"{self._path} holds a table of another kind")
        return metadata | {"layers": [_Layer(*layer) for layer in metadata["layers"]]}
