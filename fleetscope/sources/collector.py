"""Fetching scheduled poll requests from the fleet service on executors.

Requests are spread over tasks and each task asks the service for its
share through a *transport*: a callable from a pandas batch of requests
(``request_id``, ``zone``, ...) to a batch of answers with ``status``,
``body`` and ``polled_at`` (one clock reading per answer, taken when it came).
Answers are landed once as raw files before anything else reads them: Spark
may rerun a task, and a second fetch would see other data, so everything
downstream works from the landed copy.  Snapshot numbers are then given in
arrival order (``polled_at``, then ``request_id``), rising with gaps, and go on
from those of earlier runs.
"""

import datetime
import http.client
import urllib.error
import urllib.parse
import urllib.request
import uuid
import zoneinfo
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from fleetscope import schema
from fleetscope.sources.storage import exists

#: Requests whose answers a task holds at once.
GROUP = 50

ANSWER = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("zone", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
])


class HttpTransport:
    """Asks ``<base_url>/cars?zoneId=<zone>`` for each request with a plain
    HTTP GET; errors become their status code and body, failed connections
    and answers that break off status 599 without a body.  The clock reading is
    the wall clock of ``time_zone`` when the answer came; without one, that of
    the executor.  A few requests run at a time."""

    def __init__(self, base_url: str, timeout: float = 30.0, time_zone: str = None, threads: int = 4):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.time_zone = time_zone
        self.threads = threads

    def _get(self, zone):
        url = f"{self.base_url}/cars?{urllib.parse.urlencode({'zoneId': int(zone)})}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):
            return 599, None

    def __call__(self, requests: pd.DataFrame) -> pd.DataFrame:
        clock = zoneinfo.ZoneInfo(self.time_zone) if self.time_zone else None

        def ask(zone):
            return *self._get(zone), datetime.datetime.now(clock).replace(tzinfo=None)

        with ThreadPoolExecutor(self.threads) as pool:
            rows = list(pool.map(ask, requests["zone"]))
        return pd.DataFrame(rows, columns=["status", "body", "polled_at"])


def fetch_answers(requests: DataFrame, transport, tasks: int = None) -> DataFrame:
    """One answer row per request, fetched on executors by ``transport``."""
    n = tasks or requests.sparkSession.sparkContext.defaultParallelism

    def fetch(batches):
        groups = (batch.iloc[k:k + GROUP] for batch in batches for k in range(0, len(batch), GROUP))
        for batch in groups:
            batch = batch.reset_index(drop=True)
            got = transport(batch).reset_index(drop=True)
            yield pd.DataFrame({"request_id": batch["request_id"], "zone": batch["zone"],
                                "status": got["status"].astype("int32"), "body": got["body"],
                                "polled_at": pd.to_datetime(got["polled_at"])})

    return requests.repartition(n).mapInPandas(fetch, ANSWER)


def collect_snapshots(requests: DataFrame, transport, landing: str, tasks: int = None) -> DataFrame:
    """Fetch every request, land the raw answers in a new folder below
    ``landing/answers``, then append them as numbered snapshot rows to
    ``landing/snapshots``.  Returns the rows of this run.  Runs over the same
    landing folder follow each other; they must not overlap."""
    spark = requests.sparkSession
    raw, landed = f"{landing}/answers/{uuid.uuid4().hex}", f"{landing}/snapshots"
    fetch_answers(requests, transport, tasks).write.mode("errorifexists").parquet(raw)
    last = 0
    if exists(spark, landed):
        last = spark.read.schema(schema.SNAPSHOTS).parquet(landed).agg(F.max("snapshot_id")).first()[0] or 0
    numbered = (spark.read.schema(ANSWER).parquet(raw).orderBy("polled_at", "request_id")
                .withColumn("snapshot_id", F.monotonically_increasing_id() + F.lit(last + 1)))
    numbered.select(*schema.SNAPSHOTS.fieldNames()).write.mode("append").parquet(landed)
    return spark.read.schema(schema.SNAPSHOTS).parquet(landed).where(F.col("snapshot_id") > last)
