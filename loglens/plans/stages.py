"""Resumable job stages whose output is reused only for an identical request."""

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.intervals import Intervals
from loglens.settings import ReportSettings
from loglens.sources.files import FileSystemClient, make_hidden_sibling_path
from loglens.sources.shards import list_shards

REQUEST_METADATA_FILE = "_request.json"


class Stages:
    """Runs the stages of a request, identified by the current shards at ``source``, interval lists and settings."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        lists: Sequence[Intervals],
        settings: Sequence[ReportSettings],
    ) -> None:
        def describe_intervals(intervals: Intervals) -> object:
            if isinstance(intervals, DataFrame):
                return _fingerprint(
                    intervals.select("interval_id", "start_time", "end_time")
                )
            return intervals

        def serialize_request(shards: DataFrame) -> str:
            params = {
                "intervals": [*map(describe_intervals, lists)],
                "settings": [*map(asdict, settings)],
            }
            return json.dumps(
                {"source": source, "shards": _fingerprint(shards), **params}
            )

        # List the source before any stage reads it. The listing is fingerprinted while the first stage runs.
        pool = ThreadPoolExecutor(1)
        self._request = pool.submit(serialize_request, list_shards(spark, source))
        pool.shutdown(wait=False)
        self._files = FileSystemClient(spark)

    def ensure(self, path: str, write: Callable[[str], None]) -> None:
        """Call ``write`` to populate the directory ``path``, unless this request has already completed it.

        Output is published together with the request metadata. Completed output with mismatched or missing
        metadata raises ``FileExistsError``. Incomplete output is moved to a hidden sibling path.
        """
        fs = self._files
        metadata_path = f"{path}/{REQUEST_METADATA_FILE}"
        if fs.is_finished(path):
            if (
                not fs.exists(metadata_path)
                or fs.read_text(metadata_path) != self._request.result()
            ):
                raise FileExistsError(
                    f"{path} already exists and was made from other input or settings"
                )
            return
        if fs.exists(path):
            fs.rename(path, make_hidden_sibling_path(path, "unfinished"))
        with fs.publishing(path) as staging:
            write(staging)
            fs.write_text(f"{staging}/{REQUEST_METADATA_FILE}", self._request.result())


def _fingerprint(df: DataFrame) -> str:
    """Compute a fingerprint of all values in ``df``, independent of row order."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)"))
    ).first()
    return f"{count}:{hash_sum}"
