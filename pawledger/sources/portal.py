"""Downloading feeds from open-data portals that page by ``$limit`` and ``$offset``.

A portal does not say how long a feed is. So each feed is read in a few lanes, each a task that
asks for every n-th page until one comes back short, and the lanes need no coordination.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.sources.tables import SCHEMAS

# This module's functions travel with the tasks, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, float], str]


@dataclass(frozen=True)
class Paging:
    """How to ask a portal. ``pause`` is the least mean time between a feed's requests, in seconds."""

    page_size: int = 5000
    timeout: float = 30
    pause: float = 0.2
    lanes: int = 4
    record_cap: int | None = None


def http_get(url: str, timeout: float) -> str:
    """The body at a URL. An error status or a timeout raises."""
    with urlopen(url, timeout=timeout) as response:
        return response.read().decode("utf-8-sig")


def fetch_pages(
    endpoints: DataFrame, paging: Paging, get: Transport = http_get
) -> DataFrame:
    """The responses of every ``portal_id``, ``feed`` and ``url``, in the form of saved pages.

    Any failed request fails the job. Every action downloads again, so store the result first.
    """
    schema = StructType.fromDDL(SCHEMAS["feed_pages"])
    arrow_schema = to_arrow_schema(schema)

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lane in batch.to_pylist():
                for page in _fetch_lane_pages(lane["url"], lane["lane"], paging, get):
                    yield pa.RecordBatch.from_pylist([lane | page], arrow_schema)

    lanes = endpoints.selectExpr(
        "portal_id", "feed", "url", f"explode(sequence(0, {paging.lanes - 1})) AS lane"
    )
    tasks = endpoints.sparkSession.sparkContext.defaultParallelism
    return lanes.repartitionByRange(tasks, "lane", "portal_id", "feed").mapInArrow(
        download, schema
    )


def _fetch_lane_pages(
    url: str, lane: int, paging: Paging, get: Transport
) -> Iterator[dict]:
    wait = lane * paging.pause
    for offset in count(lane * paging.page_size, paging.lanes * paging.page_size):
        if paging.record_cap and offset >= paging.record_cap:
            return
        time.sleep(wait)
        wait = paging.lanes * paging.pause

        # Ordering by the portal's row id keeps records from moving between pages.
        query = urlencode(
            {"$limit": paging.page_size, "$offset": offset, "$order": ":id"}
        )
        body = get(f"{url}{'&' if '?' in url else '?'}{query}", paging.timeout)
        records = json.loads(body)
        if not isinstance(records, list):
            raise ValueError(f"{url} sent no array of records at offset {offset}")
        yield {
            "response_id": time.time_ns(),
            "page_offset": offset,
            "page_limit": paging.page_size,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "http_status": 200,
            "body": body,
        }
        if len(records) < paging.page_size:
            return
