"""Run the enrichment job in checkpointed stages, so a restart doesn't repeat the geocoding."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgeclime import schemas
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.geocoding.lookup import fill_geocoded, geocode_missing
from lodgeclime.operators.picks import deduplicate_by_key
from lodgeclime.plans import enrichment
from lodgeclime.sources import day_folders, folders
from lodgeclime.sources.handover_csv import read_handover, write_handover

STAGES = ("geocode", "fill", "geohash", "join")

_GEOCODED_SCHEMA = StructType(list(schemas.HOTELS)).add("geocoded_latitude", "double")
_GEOCODED_SCHEMA = _GEOCODED_SCHEMA.add("geocoded_longitude", "double")
_GEOHASHED_SCHEMA = StructType(list(schemas.HOTELS)).add("geohash", "string")


@dataclass(frozen=True)
class StagedEnrichment:
    """A resumable run that stores stage outputs in `folder`. Use a new folder for new input."""

    spark: SparkSession
    folder: str

    def run(
        self,
        hotels: DataFrame,
        weather: DataFrame,
        geocoder: Geocoder,
        until: str = STAGES[-1],
    ) -> list[str]:
        """Run the pending stages up to and including `until`, and return their names."""
        stage_runners: dict[str, Callable[[], None]] = {
            "geocode": lambda: self.geocode(hotels, geocoder),
            "fill": lambda: self.fill(hotels),
            "geohash": lambda: self.geohash(weather),
            "join": self.join,
        }
        finished = folders.list_children(self.spark, self._path("finished"))
        pending = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if stage not in finished
        ]
        for stage in pending:
            stage_runners[stage]()
            folders.make_dirs(self.spark, self._path(f"finished/{stage}"))
        return pending

    def geocode(self, hotels: DataFrame, geocoder: Geocoder) -> None:
        """Geocode the hotels with a missing coordinate and save the results."""
        geocoded = geocode_missing(hotels.select(schemas.HOTELS.names), geocoder)
        write_handover(geocoded, self._path("geocoded_hotels"))

    def fill(self, hotels: DataFrame) -> None:
        """Fill missing coordinates from the geocoding results and save all hotels."""
        geocoded = read_handover(
            self.spark, self._path("geocoded_hotels"), _GEOCODED_SCHEMA
        )
        filled = fill_geocoded(hotels.select(schemas.HOTELS.names), geocoded)
        write_handover(filled, self._path("filled_hotels"))

    def geohash(self, weather: DataFrame) -> None:
        """Add a geohash column to the filled hotels and the weather, and save both."""
        filled = read_handover(self.spark, self._path("filled_hotels"), schemas.HOTELS)
        write_handover(
            enrichment.geohash_hotels(filled), self._path("geohashed_hotels")
        )
        geohashed = enrichment.geohash_weather(weather.select(schemas.WEATHER.names))
        geohashed.write.mode("overwrite").parquet(self._path("geohashed_weather"))

    def join(self) -> None:
        """Join the deduplicated readings to the hotels and save the enriched output."""
        hotels = read_handover(
            self.spark, self._path("geohashed_hotels"), _GEOHASHED_SCHEMA
        )
        weather = day_folders.read_with_inferred_schema(
            self.spark, self._path("geohashed_weather")
        )
        readings = deduplicate_by_key(weather, enrichment.CELL_DAY_KEYS)
        enrichment.write_joined(readings, hotels, self._path("output"))

    def output(self) -> DataFrame:
        return day_folders.read_enriched(self.spark, self._path("output"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
