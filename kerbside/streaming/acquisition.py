"""Streaming jobs that track the results and health of a running acquisition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, window

from kerbside.operators.areas import scope
from kerbside.operators.pois import POI_KEY, deduplicate_pois, classify_bronze_pois
from kerbside.operators.responses import validate_responses
from kerbside.operators.skew import skew_safe_join
from kerbside.sources import schemas
from kerbside.sources.scratch import checkpoint
from kerbside.streaming.job import ELEMENT_PARTITION_EXPR, StreamJob

_HEALTH_SCHEMA = (
    "window_start timestamp, scope string, requests bigint, good bigint, empty bigint, "
    "throttled bigint, failed bigint, max_duration_ms int"
)


class StagedPoiStream(StreamJob):
    """Upserts staged POIs as bronze files land. Deduplication keeps the earliest record, even if it arrives late."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.pois = self.table(
            "pois",
            f"{schemas.STAGED_POI_SCHEMA}, last_fetched_at timestamp",
            POI_KEY,
            ELEMENT_PARTITION_EXPR,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return classify_bronze_pois(
            feed, "nodes", "tags", col("fetched_at").alias("last_fetched_at")
        )

    def update(self, batch: DataFrame, version: int) -> None:
        batch = checkpoint(batch)
        existing = skew_safe_join(
            self.pois.read_for(batch, version - 1),
            batch.select(*POI_KEY),
            POI_KEY,
            "semi",
        )
        merged = deduplicate_pois(
            existing.unionByName(batch), last_fetched_at=F.max("last_fetched_at")
        )
        self.pois.commit(merged, version=version)

    def result(self) -> DataFrame:
        return self.pois.read()


class FetchHealthStream(StreamJob):
    """Counts successful, empty, throttled and failed requests in one-hour windows that slide every 15 minutes.

    The state is only one id per response and a few counts per window, so it stays in Spark's state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.health = self.table(
            "health",
            _HEALTH_SCHEMA,
            ["window_start", "scope"],
            "unix_seconds(window_start) DIV 86400",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        outcomes = validate_responses(feed).select(
            "response_id",
            "requested_at",
            "duration_ms",
            "problem",
            scope(),
            size("elements").alias("elements"),
        )
        return (
            outcomes.dropDuplicates(["response_id"])
            .groupBy(
                window("requested_at", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                ),
                "scope",
            )
            .agg(
                expr("count(*) AS requests"),
                expr("count_if(problem IS NULL) AS good"),
                expr("count_if(problem IS NULL AND elements = 0) AS empty"),
                expr("count_if(problem = 'status_429') AS throttled"),
                expr("count_if(problem != 'status_429') AS failed"),
                expr("max(duration_ms) AS max_duration_ms"),
            )
        )

    def update(self, batch: DataFrame, version: int) -> None:
        # Materialise the batch even if this version is already committed. Otherwise Spark does not save its state.
        self.health.commit(checkpoint(batch), version=version)

    def result(self) -> DataFrame:
        return self.health.read()


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the staged POIs incrementally from the fetched elements, reading each file once."""
    job = StagedPoiStream(spark, output_dir)
    return job.catch_up(job.replay(data_dir, "fetched_pois")).drop("nodes", "tags")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the map service's responses and return request metrics per one-hour sliding window."""
    job = FetchHealthStream(spark, output_dir)
    return job.catch_up(job.replay(data_dir, "area_responses"))
