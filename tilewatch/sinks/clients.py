"""Delivery to external endpoints through injected clients.

A client factory is called once per partition on the executor, so each task
opens one connection. Publishing reconnects and retries once, then fails the
task (and so the micro-batch, which Spark retries); posting logs every failure
and carries on. Both return a delivery log as a DataFrame, which Spark writes
wherever the job keeps its output.

The HTTP client speaks to the evaluation endpoint with the standard library.
"""

from __future__ import annotations

import urllib.error
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.session import ship_package


class DeliveryError(RuntimeError):
    pass


class RecordingClient:
    """Accepts everything and sends nothing, for dry runs: the delivery log holds what it received."""

    def publish(self, channel: str, line: str) -> None:
        pass

    def post(self, path: str, body: str, request_id=None) -> tuple[int | None, str | None]:
        return 200, None

    def close(self) -> None:
        pass


class HttpClient:
    """Posts JSON bodies to ``base_url + path``; returns (status, error)."""

    def __init__(self, base_url: str, timeout: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def post(self, path: str, body: str, request_id=None) -> tuple[int | None, str | None]:
        req = urllib.request.Request(self.base_url + path, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, None
        except urllib.error.HTTPError as exc:
            return exc.code, str(exc.reason)
        except OSError as exc:
            return None, f"{type(exc).__name__}: {exc}"

    def close(self) -> None:
        pass


class HttpClientFactory:
    def __init__(self, base_url: str):
        self.base_url = base_url

    def __call__(self):
        return HttpClient(self.base_url)


POST_LOG = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def post_results(requests: DataFrame, client_factory) -> DataFrame:
    """Post each ``feed_id, path, body`` row; returns the delivery log (status, error per request).

    Requests are unordered; a failure is logged and the others go on.
    """
    ship_package(requests.sparkSession)
    def run(batches):
        client = client_factory()
        try:
            for batch in batches:
                ids = batch.column("feed_id").to_pylist()
                paths = batch.column("path").to_pylist()
                bodies = batch.column("body").to_pylist()
                status, errors = [], []
                for request_id, path, body in zip(ids, paths, bodies):
                    try:
                        code, err = client.post(path, body, request_id)
                    except Exception as exc:  # a broken client must not stop the others
                        code, err = None, f"{type(exc).__name__}: {exc}"
                    status.append(code)
                    errors.append(err)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(paths, pa.string()), pa.array(bodies, pa.string()),
                     pa.array(status, pa.int32()), pa.array(errors, pa.string())],
                    names=["feed_id", "path", "body", "http_status", "error"])
        finally:
            client.close()

    return requests.select("feed_id", "path", "body").mapInArrow(run, POST_LOG)


def publish_lines(lines: DataFrame, client_factory) -> DataFrame:
    """Publish each ``channel, line`` row through one client per task; returns the rows that were published.

    A failure reconnects and tries once more, then fails the task. Lines leave when the result is
    computed, so write it once and read what was written.
    """
    ship_package(lines.sparkSession)

    def run(batches):
        client = client_factory()
        try:
            for batch in batches:
                for channel, line in zip(batch.column("channel").to_pylist(), batch.column("line").to_pylist(), strict=True):
                    try:
                        client.publish(channel, line)
                    except Exception:
                        client.close()
                        client = client_factory()
                        try:
                            client.publish(channel, line)
                        except Exception as exc:
                            raise DeliveryError(f"publishing to {channel} failed twice") from exc
                yield batch
        finally:
            client.close()

    return lines.select("channel", "line").mapInArrow(run, "channel string, line string")


def requests_for_reports(reports: DataFrame, query: int = 0) -> DataFrame:
    """Endpoint path and JSON body for each parsed Q3 result row."""
    body = F.to_json(F.struct(
        F.col("seq_id").alias("batch_id"), F.lit(query).alias("query"), "print_id", "tile_id", "saturated",
        "centroids"))
    path = F.format_string(f"/api/result/{query}/%s/%d", F.col("bench_id"), F.col("seq_id"))
    return reports.select("feed_id", path.alias("path"), body.alias("body"))
