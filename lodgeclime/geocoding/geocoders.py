"""The geocoders that a job can be given. `web.WebGeocoder` adds one that calls a service."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from lodgeclime.geocoding.answers import get_latest_answers
from lodgeclime.operators.joins import get_shuffle_partitions
from lodgeclime.sources.scratch import materialize, materialize_with_metrics

GeocodeFunction = Callable[[str], tuple[float, float] | None]


class Geocoder(Protocol):
    def __call__(self, requests: DataFrame) -> DataFrame:
        """Answer a table of distinct `query_text` with (query_text, lat, lng).

        At most one row per text. A text without a position is a miss, unless an optional column
        `unanswered` says that it couldn't be asked. Other texts are ignored.
        """


@dataclass(frozen=True)
class LoggedGeocoder:
    """Answers from a log of earlier calls to the service, which costs nothing and is repeatable."""

    replies: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        return get_latest_answers(self.replies, requests)


@dataclass(frozen=True)
class TableGeocoder:
    """Answers from a table with one position per text, such as a stored gazetteer."""

    entries: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        return self.entries


@dataclass(frozen=True)
class FunctionGeocoder:
    """Answers by calling `locate` on the executors; it gives (lat, lng), or None for a miss.

    The answers are saved at once, so that later actions on the result don't repeat the calls.
    """

    locate: GeocodeFunction

    def __call__(self, requests: DataFrame) -> DataFrame:
        locate_all = partial(_geocode_batches, locate=self.locate)
        dealt = requests.repartition(get_shuffle_partitions(requests))
        columns = "query_text string, lat double, lng double"
        return materialize(dealt.mapInPandas(locate_all, columns))


@dataclass(frozen=True)
class StrictGeocoder:
    """Wraps a geocoder so that an address without a position stops the job before it writes."""

    geocoder: Geocoder

    def __call__(self, requests: DataFrame) -> DataFrame:
        is_miss = isnull("lat") | isnull("lng")
        answers, misses = materialize_with_metrics(
            requests.join(self.geocoder(requests), "query_text", "left"),
            count=count_if(is_miss),
            example=F.min(when(is_miss, col("query_text"))),
        )
        if misses["count"]:
            raise LookupError(
                f"{misses['count']} addresses not found, e.g. {misses['example']!r}"
            )
        return answers


def _geocode_batches(
    batches: Iterator[pd.DataFrame], locate: GeocodeFunction
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [
            (text, *position)
            for text in batch["query_text"]
            if (position := locate(text))
        ]
        yield pd.DataFrame(found, columns=["query_text", "lat", "lng"])
