"""Incrementally maintain a saved output from the weather feed and hotel changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.hotels.catalogue import CHANGE_ORDER, Catalogue
from lodgeclime.operators.joins import materialized_join
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.plans import refresh
from lodgeclime.plans.enrichment import geohash_hotels
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources import folders
from lodgeclime.sources.scratch import materialize, scratch_scope


class IncrementalOutput:
    """Keeps `<folder>/output` equal to a full rebuild and stores the geocoded hotels alongside it.

    Weather and hotel batches may be late, duplicated or out of order, and an interrupted batch can
    be retried.
    """

    def __init__(self, spark: SparkSession, folder: str, geocoder: Geocoder):
        self.output = f"{folder}/output"
        self._spark = spark
        self._geocoder = geocoder
        self._catalogue = Catalogue(spark, f"{folder}/hotels")
        self._stale_cells = folders.NumberedFolderLog(spark, f"{folder}/stale_cells")

    def load(self, weather: DataFrame, hotels: DataFrame) -> None:
        """Run a full load from stored weather and the initial hotel snapshot."""
        with scratch_scope(self._spark):
            self._catalogue.load(geocode_and_fill(hotels, self._geocoder))
            refresh.save_refreshable(weather, self._catalogue.read(), self.output)

    def apply_feed(self, feed: DataFrame) -> None:
        with scratch_scope(self._spark):
            self._rejoin_stale_cells()
            refresh.apply_feed(feed, self._catalogue.read(), self.output)

    def apply_changes(self, changes: DataFrame) -> None:
        with scratch_scope(self._spark):
            self._rejoin_stale_cells()
            latest = materialize(get_latest_records(changes, ["id"], *CHANGE_ORDER))
            latest = materialize(geocode_and_fill(latest, self._geocoder))
            before = materialized_join(
                self._catalogue.read(), latest.select("id"), ["id"], "left_semi"
            )
            after = latest.where(col("op") != "delete")
            cells = geohash_hotels(
                before.select(COORDINATE_COLUMNS).union(
                    after.select(COORDINATE_COLUMNS)
                )
            ).select("geohash")
            # Log the affected cells first: updating the catalogue overwrites the old coordinates.
            entry = self._stale_cells.add()
            cells.dropna().distinct().write.parquet(f"{entry}/cells")
            folders.make_dirs(self._spark, f"{entry}/complete")
            self._catalogue.apply(latest)
            self._rejoin_stale_cells()

    def read(self) -> DataFrame:
        """Return the enriched rows with their source `feed_id` and `change_id`."""
        return refresh.read_output(self._catalogue.read(), self.output)

    def _rejoin_stale_cells(self) -> None:
        entry = self._stale_cells.latest_with("complete")
        if entry and not folders.exists(self._spark, f"{entry}/done"):
            hotels = self._catalogue.read()
            refresh.recover(hotels, self.output)
            cells = self._spark.read.schema("geohash string").parquet(f"{entry}/cells")
            refresh.rejoin_cells(cells, geohash_hotels(hotels), self.output)
            folders.make_dirs(self._spark, f"{entry}/done")
            self._stale_cells.drop_superseded()
