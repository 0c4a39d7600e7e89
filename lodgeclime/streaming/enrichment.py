"""Streaming version of the enrichment job, run on the weather feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from lodgeclime.plans import enrichment
from lodgeclime.plans.enrichment import CELL_DAY_KEYS
from lodgeclime.sources import day_folders, folders
from lodgeclime.streaming.runtime import SeenKeys, StreamJob


class EnrichmentStream(StreamJob):
    """Deduplicates readings by cell and date, joins them to hotels and appends the result.

    Each key keeps one reading from the first batch that contains it. Map-side aggregation and range
    partitioning by cell prevent skew from a high-volume station or a single-date batch.
    """

    def start(
        self, feed: DataFrame, hotels: DataFrame, broadcast_bytes: int | None = None
    ) -> StreamingQuery:
        """Start the query. The geocoded `hotels` are computed once and fixed until a restart."""
        join_by_day = enrichment.make_day_joiner(
            enrichment.geohash_hotels(hotels), broadcast_bytes
        )
        seen_keys = SeenKeys(
            self.spark, self.path("seen"), CELL_DAY_KEYS, xxhash64("wthr_date")
        )
        staging_log = folders.NumberedFolderLog(self.spark, self.path("staged"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Move files to the output only after all are staged. A retry moves any remaining files.
            staging_dir = staging_log.latest_with("batch.json")
            if (
                staging_dir is None
                or folders.read_note(self.spark, f"{staging_dir}/batch.json")
                != batch_id
            ):
                staging_dir = staging_log.add()
                new_readings = seen_keys.first_seen(
                    enrichment.deduplicate_cell_days(batch_df), batch_id
                )
                day_folders.write_gathered(
                    join_by_day(new_readings), f"{staging_dir}/rows"
                )
                folders.write_json_atomically(
                    self.spark, f"{staging_dir}/batch.json", batch_id
                )
            folders.move_data_files(
                self.spark, f"{staging_dir}/rows", self.path("output")
            )
            staging_log.drop_superseded()

        return self._start_batches(feed, process_batch)

    def result(self) -> DataFrame:
        folders.make_dirs(self.spark, self.path("output"))
        return day_folders.read_enriched(self.spark, self.path("output"))
