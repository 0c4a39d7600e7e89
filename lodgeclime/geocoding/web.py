"""Geocode addresses by calling a web service from within the job.

Spark finds the addresses that still need a call and repartitions them across a fixed number of
tasks, which share the rate limit. Every call is appended to a reply log, and answers are read from
that log, so a restart only calls the service for addresses that are still unanswered.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from lodgeclime import schemas
from lodgeclime.functions.replies import is_successful_reply
from lodgeclime.geocoding.answers import get_latest_answers
from lodgeclime.geocoding.service import (
    FATAL_STATUSES,
    QUOTA_EXCEEDED_STATUS,
    GeocodingService,
)
from lodgeclime.sources import folders
from lodgeclime.sources.scratch import materialize_with_metrics, new_scratch_path


class UnansweredError(RuntimeError):
    """Raised when addresses remain unanswered. Calls are logged, so a rerun retries only those addresses."""

    def __init__(self, addresses: int, final_status: int | None):
        reasons = {
            None: "calls kept failing",
            QUOTA_EXCEEDED_STATUS: "the quota is used up",
        }
        reason = reasons.get(
            final_status, f"the key was refused with status {final_status}"
        )
        super().__init__(
            f"the geocoding service left {addresses} addresses unanswered: {reason}"
        )
        self.addresses = addresses
        self.final_status = final_status


@dataclass(frozen=True)
class WebGeocoder:
    """A geocoder that calls a web service and logs each call to `log_path`.

    Raises `UnansweredError` before the job writes any output if an address remains unanswered.
    With `allow_unanswered`, such addresses are flagged as `unanswered` instead, which is distinct
    from a lookup that found no match.

    Keep `spark.speculation` disabled, as speculative tasks would exceed the rate limit.
    """

    service: GeocodingService
    log_path: str
    calls_per_second: float = 1.0
    tasks: int = 4
    # Approximate batch size per log commit, which limits the work lost if the job is interrupted.
    addresses_per_commit: int = 2_000
    allow_unanswered: bool = False

    def __call__(self, requests: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        folders.make_dirs(spark, self.log_path)
        pending, address_count = self._unanswered(requests)
        fatal_status = self._call_in_shares(
            pending, math.ceil(address_count / self.addresses_per_commit)
        )
        unanswered, address_count = self._unanswered(pending)
        if address_count and not self.allow_unanswered:
            raise UnansweredError(address_count, fatal_status)
        answers = get_latest_answers(self.read_log(spark), requests)
        unanswered = unanswered.withColumn("unanswered", lit(True))
        return answers.unionByName(unanswered, allowMissingColumns=True)

    def read_log(self, spark: SparkSession) -> DataFrame:
        """Read all logged calls. `reply_id` is the call timestamp in nanoseconds."""
        return spark.read.schema(schemas.GEOCODER_REPLIES).parquet(self.log_path)

    def _unanswered(self, requests: DataFrame) -> tuple[DataFrame, int]:
        answered = self.read_log(requests.sparkSession).where(is_successful_reply())
        pending = requests.join(
            answered.select("query_text").distinct(), "query_text", "left_anti"
        )
        pending, metrics = materialize_with_metrics(pending, addresses=count("*"))
        return pending, metrics["addresses"]

    def _call_in_shares(self, pending: DataFrame, num_batches: int) -> int | None:
        """Geocode in batches, committing the log after each. Stop at and return any fatal status."""
        if num_batches <= 1:
            return self._call_and_log(pending) if num_batches else None
        spark = pending.sparkSession
        path = new_scratch_path(pending.sparkSession, "due-addresses")
        batched = pending.withColumn(
            "share", pmod(xxhash64("query_text"), lit(num_batches))
        )
        batched.repartition("share").write.partitionBy("share").parquet(path)
        for name in folders.list_children(spark, path):
            if name.startswith("share="):
                batch = spark.read.schema(pending.schema).parquet(f"{path}/{name}")
                if fatal_status := self._call_and_log(batch):
                    return fatal_status
        return None

    def _call_and_log(self, requests: DataFrame) -> int | None:
        geocode_partition = partial(
            self.service.call_all, seconds_apart=self.tasks / self.calls_per_second
        )
        partitioned = requests.repartition(self.tasks, "query_text")
        observation = Observation()
        fatal_status = F.max(
            when(col("status").isin(*FATAL_STATUSES), col("status"))
        ).alias("final")
        replies = partitioned.mapInPandas(
            geocode_partition, schemas.GEOCODER_REPLIES
        ).observe(observation, fatal_status)
        replies.write.mode("append").parquet(self.log_path)
        return observation.get["final"]
