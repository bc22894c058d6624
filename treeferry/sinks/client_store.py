"""A destination store that probes and writes individual objects through clients created in Spark tasks."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeferry.functions.items import LISTING_ORDER
from treeferry.operators.manifest import with_provenance
from treeferry.operators.tasks import (
    Record,
    extend_schema,
    map_records,
    task_count,
    null_columns,
)
from treeferry.operators.waves import (
    LANES_PER_UNCAPPED_TASK,
    schedule_waves,
    lane_threads,
    run_lanes,
)
from treeferry.options import DEFAULTS
from treeferry.sinks.base import (
    OUTCOME_COLUMNS,
    OUTCOME_SCHEMA,
    PROBE_COLUMNS,
    PROBE_SCHEMA,
    Transfer,
    probe_inventory,
)
from treeferry.sinks.client import ObjectClient, ObjectInfo, PartLimits, Write
from treeferry.sinks.copying import Copier, CopyTask, StopSignal
from treeferry.sinks.probing import probe_lane
from treeferry.sinks.receipts import STATUS_STARTED, RECEIPT_KEY, read_receipts
from treeferry.sources.base import Source
from treeferry.storage import (
    SizedDataFrame,
    checkpoint_subsets,
    new_folder_path,
    qualify_path,
    save,
)

KEYS_PER_TASK = 60_000
# Fixed per-request overhead, expressed in bytes. It bounds the rows per task even when files are very small.
REQUEST_BYTES = 8 << 10

_MAX_ROWS_PER_TASK = 50_000


def _checkpoint_as_table(rows: DataFrame) -> SizedDataFrame:
    return checkpoint_subsets(rows, as_table=True, everything="true")["everything"]


def _probe_keys(
    connect: Callable[[], ObjectClient], num_threads: int, keys: Iterator[Record]
) -> Iterator[Record]:
    """Probe ``keys`` and return the results, omitting keys that are absent."""
    return (
        result
        for result in run_lanes(keys, num_threads, partial(probe_lane, connect))
        if "head_status" in result
    )


class ClientStore:
    """Probes and writes objects through ``connect()``, limiting in-flight requests to each job's ``concurrency``.

    Work is scheduled in :mod:`waves <treeferry.operators.waves>` of tasks that each copy at most ``task_bytes``,
    which defaults to the source's setting. A file larger than its job's ``part_size_bytes`` uses a multipart upload,
    subject to the store's ``part_limits``. Its parts may be copied by different tasks, and it becomes visible after
    the last wave. With ``keep_existing``, every write is conditional.

    ``max_tasks``, like the source's ``max_tasks``, also caps concurrent requests across all jobs. Use
    ``throttled=False`` for stores that need no rate limiting: ``concurrency`` is then ignored, and file contents
    held in a table are hash-partitioned across tasks without sorting. Keys listed in the optional ``inventory``
    table are resolved from it instead of being probed. If two jobs write the same key in one run, their order is
    undefined.
    """

    # SQL expression that sorts a bucket's keys in the store's listing order.
    listed_order = "dest_key"

    def __init__(
        self,
        connect: Callable[[], ObjectClient],
        max_tasks: int | None = None,
        inventory: DataFrame | None = None,
        throttled: bool = True,
        part_limits: PartLimits = PartLimits(),
        task_bytes: int | None = None,
    ):
        self.connect = connect
        self.max_tasks = max_tasks
        self.inventory = inventory
        self.throttled = throttled
        self.part_limits = part_limits
        self.task_bytes = task_bytes

    def probe(self, keys: DataFrame, needed: str = "true") -> DataFrame:
        if self.inventory is None:
            status_df = keys.withColumns(null_columns(PROBE_SCHEMA))
        else:
            status_df = probe_inventory(keys, self.inventory)
        needs_probe = f"(({needed}) AND head_status IS NULL) <=> true"
        indexed_df = status_df.withColumn("_row", F.monotonically_increasing_id())
        subsets = checkpoint_subsets(
            indexed_df, as_table=True, open=needs_probe, answered=f"NOT {needs_probe}"
        )
        if not subsets["open"].rows:
            return subsets["answered"].frame.drop("_row")
        defaults = {
            name: F.lit(DEFAULTS[name])
            for name in ("job_id", "concurrency")
            if name not in keys.columns
        }
        work = self.costed(
            subsets["open"], "1L", listed_as=F.expr(self.listed_order), **defaults
        )
        # Sort and send only the keys to the tasks. The other columns are joined back from the checkpoint.
        work = work.select(
            "_row", "job_id", "concurrency", "cost", "bucket", "dest_key", "listed_as"
        )
        waves = schedule_waves(
            work, ["bucket", "listed_as"], KEYS_PER_TASK, self.max_tasks
        )
        results_df = waves.run(
            partial(_probe_keys, self.connect, lane_threads(self.max_tasks)),
            f"_row BIGINT, {PROBE_SCHEMA}",
        )
        probed_df = (
            subsets["open"].frame.drop(*PROBE_COLUMNS).join(results_df, "_row", "left")
        )
        return probed_df.select(*status_df.columns).union(
            subsets["answered"].frame.drop("_row")
        )

    def store(
        self, attempts: DataFrame, source: Source, transfer: Transfer
    ) -> DataFrame:
        spark = attempts.sparkSession
        output_cols = [*attempts.columns, *OUTCOME_COLUMNS]
        transfer = replace(
            transfer, receipts=transfer.receipts or new_folder_path(spark, "receipts")
        )
        if (receipts_df := read_receipts(spark, transfer.receipts)) is None:
            pending_df = attempts.withColumns(null_columns("upload STRING"))
            return (
                _CopyAttempt(self, source, transfer, pending_df)
                .outcomes()
                .select(*output_cols)
            )
        status_df = save(
            attempts.join(receipts_df.drop("error"), list(RECEIPT_KEY), "left")
        )
        pending_df = status_df.where("NOT status <=> 'uploaded'")
        pending_df = pending_df.selectExpr(
            *attempts.columns, f"if(status = '{STATUS_STARTED}', etag, NULL) AS upload"
        )
        uploaded_df = status_df.where("status = 'uploaded'").withColumn(
            "parts_sent", F.lit(0)
        )
        return (
            _CopyAttempt(self, source, transfer, pending_df)
            .outcomes()
            .select(*output_cols)
            .union(uploaded_df.select(*output_cols))
        )

    def costed(
        self, rows: SizedDataFrame, cost: str, **columns: Column
    ) -> SizedDataFrame:
        """Add ``cost`` and any extra columns for wave scheduling, and null out ``concurrency`` if unthrottled."""
        overrides = {} if self.throttled else null_columns("concurrency INT")
        return replace(
            rows,
            frame=rows.frame.withColumns(
                {"cost": F.expr(cost), **columns, **overrides}
            ),
        )

    def write_object(
        self, request: Write, chunks_df: DataFrame, part_bytes: int = 16 << 20
    ) -> ObjectInfo:
        """Write one object of any size as a distributed multipart upload, and publish it atomically.

        ``chunks_df`` must be materialized. Each row holds a small ``content`` value and its ``first_byte`` offset.
        """
        size = chunks_df.agg(F.sum(F.octet_length("content"))).first()[0]
        part_bytes = max(
            part_bytes,
            2 * self.part_limits.least_bytes,
            size // self.part_limits.most_parts + 1,
        )
        num_tasks = min(size // part_bytes + 1, self.max_tasks or size)
        parts_df = (
            chunks_df.withColumn(
                "part", F.expr(f"int(first_byte DIV {part_bytes}) + 1")
            )
            .repartitionById(num_tasks, "part")
            .sortWithinPartitions("first_byte")
        )
        connect, client = self.connect, self.connect()
        upload_id = client.begin(request)

        def upload_parts(rows: Iterator[Record]) -> Iterator[Record]:
            task_client = connect()
            for part_number, chunks in groupby(rows, itemgetter("part")):
                chunks = list(chunks)
                etag = task_client.put_part(
                    request,
                    upload_id,
                    part_number,
                    chunks[0]["first_byte"],
                    map(itemgetter("content"), chunks),
                )
                yield {"part": part_number, "tag": etag}

        try:
            return client.complete(
                request,
                upload_id,
                dict(
                    map_records(
                        parts_df, upload_parts, "part INT, tag STRING"
                    ).collect()
                ),
            )
        finally:
            client.abort(request, upload_id)


class _CopyAttempt:
    """One attempt to copy a transfer's pending files: start multipart uploads, copy, then complete the uploads."""

    def __init__(
        self,
        store: ClientStore,
        source: Source,
        transfer: Transfer,
        pending_df: DataFrame,
    ):
        spark = pending_df.sparkSession
        self.store = store
        self.source = source
        self.pending = pending_df
        self.max_tasks = min(
            filter(None, (store.max_tasks, source.max_tasks)), default=None
        )
        self.task = CopyTask(
            source.open_reader,
            store.connect,
            transfer.run,
            f"{qualify_path(spark, transfer.receipts)}/attempt-{uuid.uuid4().hex}",
            (
                f"{qualify_path(spark, new_folder_path(spark, 'transfer'))}/stopped"
                if transfer.stop_on_error
                else None
            ),
            lane_threads(self.max_tasks),
            store.task_bytes or source.task_bytes,
        )
        self.request_bytes = max(
            REQUEST_BYTES, self.task.task_bytes // _MAX_ROWS_PER_TASK
        )

    def outcomes(self) -> DataFrame:
        limits = self.store.part_limits
        target_part_bytes = (
            f"least(part_size_bytes, {self.task.task_bytes // 3 - self.request_bytes})"
        )
        sized_df = self.source.sized(self.pending).selectExpr(
            "* EXCEPT (body_bytes)",
            "if(action = 'copy', coalesce(body_bytes, 0), 0) AS body_bytes",
            f"greatest({target_part_bytes}, {limits.least_bytes}, (body_bytes - 1) DIV {limits.most_parts} + 1) AS part_bytes",
        )
        is_large = "(body_bytes > part_bytes OR upload IS NOT NULL)"
        files = checkpoint_subsets(
            sized_df, as_table=True, large=is_large, small=f"NOT {is_large}"
        )
        if not files["large"].rows:
            return self._copy(
                replace(files["small"], frame=_explode_parts(files["small"].frame))
            )
        uploads_df = self._step(
            Copier.begin, files["large"], sized_df.schema.toNullable()
        )
        copied_df = self._copy(
            _checkpoint_as_table(_explode_parts(files["small"].frame.union(uploads_df)))
        )
        part_summary_df = (
            copied_df.where("part IS NOT NULL")
            .groupBy(*RECEIPT_KEY)
            .agg(
                F.expr(
                    "map_from_entries(collect_list(if(etag IS NULL, NULL, struct(part, etag)))) AS tags"
                ),
                F.expr("min(error) AS part_error"),
                F.expr("count(*) AS pieces"),
                F.expr("sum(parts_sent) AS pieces_sent"),
                F.expr("min(started_at) AS started_at"),
            )
        )
        completed_df = self._step(
            Copier.complete,
            _checkpoint_as_table(uploads_df.join(part_summary_df, list(RECEIPT_KEY))),
            copied_df.schema,
        )
        return copied_df.where("part IS NULL").union(completed_df)

    def _step(
        self,
        step: Callable[[Copier, Record], Record],
        files: SizedDataFrame,
        schema: StructType,
    ) -> DataFrame:
        work = self.store.costed(files, f"{self.request_bytes}L")
        waves = schedule_waves(
            work, LISTING_ORDER, self.task.task_bytes, self.max_tasks
        )
        return waves.run(partial(self.task.run, step), schema, prepare=with_provenance)

    def _copy(self, parts: SizedDataFrame) -> DataFrame:
        # A large remote file with no multipart upload has a size the source didn't confirm, so treat it as unknown.
        known_bytes = (
            "if(piece_bytes > part_bytes, 0, piece_bytes)"
            if self.source.is_remote
            else "piece_bytes"
        )
        work = self.store.costed(
            parts,
            f"least({known_bytes}, {self.task.task_bytes}) + {self.request_bytes}",
        )
        copy_partition = partial(self.task.run, Copier.copy)
        schema = extend_schema(self.pending.schema, f"{OUTCOME_SCHEMA}, part INT")
        if not (self.store.throttled or self.max_tasks or self.source.is_remote):
            lane_expr = (
                f"pmod(xxhash64(dest_key, part), {LANES_PER_UNCAPPED_TASK}) AS lane"
            )
            staged_df = self.source.stage(
                work.frame.selectExpr("*", "0 AS wave", lane_expr, "0 AS place")
            )
            # Spark sizes partitions by bytes, which ignores the request overhead of many small files.
            min_partitions = (
                1
                + 2
                * (work.frame.agg(F.sum("cost")).first()[0] or 0)
                // self.task.task_bytes
            )
            num_cores = task_count(staged_df)
            partitioned_df = staged_df.repartition(
                math.ceil(min_partitions / num_cores) * num_cores,
                "bucket",
                "dest_key",
                "part",
            )
            return save(
                map_records(with_provenance(partitioned_df), copy_partition, schema)
            )
        waves = schedule_waves(
            work, [*LISTING_ORDER, "part"], self.task.task_bytes, self.max_tasks
        )
        return replace(waves, rows=self.source.stage(waves.rows)).run(
            copy_partition, schema, self._is_stopped, with_provenance
        )

    def _is_stopped(self) -> bool:
        return (
            self.task.stop_uri is not None and StopSignal(self.task.stop_uri).received()
        )


def _explode_parts(files_df: DataFrame) -> DataFrame:
    """Explode multipart files into one row per ``part``. Other files keep a single row with a null ``part``."""
    return (
        files_df.selectExpr(
            "*",
            "if(upload IS NULL, 1, (greatest(body_bytes, 1) - 1) DIV part_bytes + 1) AS pieces",
        )
        .selectExpr(
            "*",
            "explode_outer(if(upload IS NULL, NULL, sequence(1, int(pieces)))) AS part",
        )
        .selectExpr("*", "coalesce((part - 1) * part_bytes, 0) AS first_byte")
        .selectExpr(
            "*",
            "if(part IS NULL, body_bytes, least(part_bytes, body_bytes - first_byte)) AS piece_bytes",
        )
    )
