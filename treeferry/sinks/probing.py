"""Finding out inside a task which keys have an object."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

from treeferry.operators.tasks import Record, format_error
from treeferry.sinks.client import ObjectClient, ProbeError

# The head_status of a probe that failed without an HTTP answer.
NO_RESPONSE_STATUS = 0

_MIN_KEYS_TO_LIST = 4


def _head_object(client: ObjectClient, bucket: str, key: str) -> Record:
    try:
        found = client.head(bucket, key)
    except Exception as error:
        status = error.status if isinstance(error, ProbeError) else NO_RESPONSE_STATUS
        return {"head_status": status, "head_error": format_error(error)}
    return (
        {}
        if found is None
        else {"head_status": 200, "object_etag": found.etag, "object_size": found.size}
    )


def probe_lane(
    connect: Callable[[], ObjectClient], lane: list[Record]
) -> Iterator[Record]:
    """Answer for a range of neighbouring keys, one request at a time.

    Listing the range settles the absent keys. A listing can't tell whether an object may be read, so the keys
    that it shows are asked for one by one, and so are all others if the store refuses to list.
    """
    client = connect()
    for bucket, rows in groupby(lane, itemgetter("bucket")):
        rows, answers = list(rows), {}
        keys = sorted({row["dest_key"] for row in rows})
        if len(keys) >= _MIN_KEYS_TO_LIST:
            with suppress(Exception):
                for key in client.find_absent(bucket, keys):
                    answers[key] = {}
        for row in rows:
            if row["dest_key"] not in answers:
                answers[row["dest_key"]] = _head_object(client, bucket, row["dest_key"])
            yield row | answers[row["dest_key"]]
