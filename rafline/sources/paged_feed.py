"""Spark data source for feeds that hand out records page by page.

A request names a page and, as a cursor, the change stamp after which records count. The answer is a JSON
object with ``data`` (a list of records), ``total_pages`` and ``total_records``. Pages are
fetched by the executors, side by side, all with the same cursor:

    spark.dataSource.register(PagedFeed)
    spark.read.format("paged_feed").option("url", url).option("updatedAfter", cursor).load()

Options:

- ``url``: address with the places ``{updated_after}``, ``{page}`` and ``{limit}``; ``https:`` and ``file:``
  addresses work alike, so saved answers can stand in for a service;
- ``updatedAfter``: the cursor, left out to get all records;
- ``limit``: records a page, 1000 by default;
- ``apiKey``: sent as the header ``X-API-Key``;
- ``attempts``: how often a page is asked for before its task fails (5). Spark then repeats the task.
"""

from __future__ import annotations

import gzip
import json
import time
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StructField, StructType

from rafline.sources.feed import RECORD_SCHEMA

PAGE_RECORDS = 1000
#: Feeds with more pages than this are read several pages a task.
MOST_TASKS = 5000
#: First bytes of gzipped content.
GZIP = b"\x1f\x8b"


def fetch_page(options: Mapping[str, str], page: int) -> dict:
    """One page of the feed, which may come gzipped; failed requests are repeated after a growing pause."""
    options = {name.lower(): value for name, value in options.items()}
    places = {"updated_after": options.get("updatedafter") or "", "page": str(page), "limit": options.get("limit", str(PAGE_RECORDS))}
    url = options["url"].format_map({k: quote(v, safe="") for k, v in places.items()})
    headers = {"Accept-Encoding": "gzip", **({"X-API-Key": options["apikey"]} if options.get("apikey") else {})}
    attempts = int(options.get("attempts", 5))
    for attempt in range(1, attempts + 1):
        try:
            with urlopen(Request(url, headers=headers), timeout=60) as answer:
                content = answer.read()
            return json.loads(gzip.decompress(content) if content.startswith(GZIP) else content)
        except (OSError, ValueError, EOFError, zlib.error):
            if attempt == attempts:
                raise
            time.sleep(min(30, 0.1 * 2**attempt))
    raise ValueError("attempts must be 1 or more")


@dataclass
class Pages(InputPartition):
    first: int
    last: int


class PagedFeedReader(DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.fields, self.options = schema.fieldNames(), dict(options)

    def partitions(self) -> list[Pages]:
        pages = int(fetch_page(self.options, 1)["total_pages"])
        step = max(1, -(-pages // MOST_TASKS))
        return [Pages(n, min(pages, n + step - 1)) for n in range(1, pages + 1, step)] or [Pages(1, 1)]

    def read(self, partition: Pages) -> Iterator[pa.RecordBatch]:
        for page in range(partition.first, partition.last + 1):
            records = fetch_page(self.options, page)["data"]
            columns = [pa.array([page] * len(records), pa.int32()) if f == "page" else pa.array([r.get(f) for r in records], pa.string()) for f in self.fields]
            yield pa.RecordBatch.from_arrays(columns, self.fields)


class PagedFeed(DataSource):
    """Records of a paged feed with the ``page`` that brought them; a field that a record lacks is null."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> StructType:
        return StructType([StructField("page", IntegerType()), *RECORD_SCHEMA.fields])

    def reader(self, schema: StructType) -> PagedFeedReader:
        if "url" not in self.options:
            raise ValueError("the option url is missing")
        return PagedFeedReader(schema, self.options)
