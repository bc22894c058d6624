"""Schedule remote calls into tasks of bounded size without exceeding any job's concurrency limit.

Each job's rows are split into equal-cost batches (the ``load`` column) using a prefix sum of their cost. A job has
``concurrency`` *lanes*, each processing one batch at a time, and a *wave* is one batch per lane. A second prefix sum
packs the batches of all jobs in a wave into tasks, and the waves run sequentially. This enforces the limit without
coordination between tasks, and bounds the work lost when a task fails.
"""

from __future__ import annotations

import threading
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import chain
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeferry.operators.skew import with_prefix_sums
from treeferry.operators.tasks import Record, map_records, task_count
from treeferry.storage import (
    SizedDataFrame,
    checkpoint_with_size,
    new_folder_path,
    save,
)

# A task can exceed its target cost by up to one batch, and a batch by up to one row, so target a third of the limit.
_SHARES_PER_TASK = 3
LANES_PER_UNCAPPED_TASK = 4
_THREADS_PER_TASK = 32
# Number of results a task can buffer, in addition to one per thread, before its lanes block on the consumer.
RESULTS_AHEAD = 128
# A task doubles its thread limit when its CPU is mostly idle over this interval.
_IDLE_SECONDS = 0.02
# A task halves its active threads when it uses more than this fraction of a core over this interval.
_BUSY_SHARE, _BUSY_SECONDS = 0.8, 0.05

_LOAD = ["turn", "lane", "job_id"]


@dataclass(frozen=True)
class WaveSchedule:
    """Stable row assignments (``wave``, ``task``, ``lane``, and ``place`` in the lane) and each wave's task count."""

    rows: DataFrame
    tasks: dict[int, int]

    def run(
        self,
        process_partition: Callable[[Iterator[Record]], Iterable[Record]],
        schema: StructType | str,
        is_cancelled: Callable[[], bool] = lambda: False,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Eagerly run ``process_partition`` on each task's rows, one wave at a time, and return the saved results.

        Once ``is_cancelled`` is true, ``process_partition`` makes no more remote calls, so all remaining waves run at once.
        ``prepare`` adds columns inside the tasks, so those columns are neither persisted nor shuffled.
        """
        spark = self.rows.sparkSession
        rows = (
            save(self.rows, partition_by=["wave"]) if len(self.tasks) > 1 else self.rows
        )
        output_dir = new_folder_path(spark, "waves")
        for wave, num_tasks in sorted(self.tasks.items()):
            if is_cancelled():
                map_records(
                    prepare(rows.where(F.col("wave") >= wave)),
                    process_partition,
                    schema,
                ).write.parquet(f"{output_dir}/rest")
                break
            wave_rows = rows.where(F.col("wave") == wave).repartitionById(
                num_tasks, "task"
            )
            map_records(prepare(wave_rows), process_partition, schema).write.parquet(
                f"{output_dir}/{wave}"
            )
        if not self.tasks:
            return map_records(rows, process_partition, schema).limit(0)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(output_dir)
        )


def _ceil_div(dividend: str, by: str | int) -> str:
    return f"(({dividend} + {by} - 1) DIV ({by}))"


def schedule_waves(
    work: SizedDataFrame,
    order: Sequence[str],
    max_task_cost: int,
    max_tasks: int | None = None,
) -> WaveSchedule:
    """Assign rows to waves, tasks and lanes, sorting each job's rows by ``order``.

    Each row needs a ``job_id``, the job's ``concurrency`` and a positive ``cost``. No task exceeds
    ``max_task_cost`` unless a single row costs more than a third of it. A job with null concurrency
    gets enough lanes to finish in one wave. No wave has more than ``max_tasks`` tasks.
    """
    target_cost = max(max_task_cost // _SHARES_PER_TASK, 1)
    parallelism = task_count(work.frame, max_tasks)
    uncapped_lanes = f"{LANES_PER_UNCAPPED_TASK} * greatest({parallelism}, {_ceil_div('total', target_cost)})"
    cost_per_batch = _ceil_div(
        "total", f"lanes * {_ceil_div('total', f'lanes * {target_cost}')}"
    )
    batched_rows = (
        with_prefix_sums(work, order, "cost", ["job_id"])
        .selectExpr("*", f"coalesce(concurrency, {uncapped_lanes}) AS lanes")
        .selectExpr("*", f"before DIV {cost_per_batch} AS load")
        .selectExpr(
            *work.frame.columns,
            "before AS place",
            "load DIV lanes AS turn",
            "load % lanes AS lane",
        )
    )
    batch_costs = batched_rows.groupBy(*_LOAD).agg(F.sum("cost").alias("cost"))
    # Even large inputs produce few batches. Measuring their size lets the join below assign tasks without another shuffle.
    batches = (
        replace(work, frame=batch_costs)
        if work.is_small
        else checkpoint_with_size(batch_costs)
    )
    slot_expr = f"(before DIV least({target_cost}, {_ceil_div('total', parallelism)}))"
    overflow_expr, task_expr = (
        (f"{slot_expr} DIV {max_tasks}", f"{slot_expr} % {max_tasks}")
        if max_tasks
        else (0, slot_expr)
    )
    assignments = with_prefix_sums(batches, _LOAD[1:], "cost", ["turn"]).selectExpr(
        *_LOAD,
        f"shiftleft(turn, 32) + {overflow_expr} AS wave",
        f"int({task_expr}) AS task",
    )
    rows = batched_rows.join(
        replace(batches, frame=assignments).lookup_side(), _LOAD
    ).drop("turn")
    # Large inputs were already saved with their prefix sums, and joining a small batch table is cheaper than saving again.
    if work.is_small or not batches.is_small:
        rows = assignments = save(rows)
    return WaveSchedule(
        rows, dict(assignments.groupBy("wave").agg(F.max("task") + 1).collect())
    )


def lane_threads(max_tasks: int | None) -> int:
    """Return the maximum threads per task. ``max_tasks`` is meant to cap concurrent requests, so it implies one."""
    return 1 if max_tasks else _THREADS_PER_TASK


def run_lanes(
    rows: Iterable[Record],
    max_threads: int,
    process_lane: Callable[[list[Record]], Iterator[Record]],
) -> Iterator[Record]:
    """Within a task, call ``process_lane`` on each lane's ordered rows, running up to ``max_threads`` lanes at once.

    Threads are added while the task's CPU is mostly idle and paused while it is busy, so a slow job blocks only its
    own lanes and fast calls don't contend for the GIL. Results are streamed, so a lane can produce any number of
    them. If a lane raises or the consumer stops reading, the remaining lanes stop after their current result.
    """
    rows_by_lane = defaultdict(list)
    for row in rows:
        rows_by_lane[row["job_id"], row["lane"]].append(row)
    pending_lanes = deque(
        sorted(rows_by_lane[key], key=itemgetter("place"))
        for key in sorted(rows_by_lane, key=itemgetter(1))
    )
    if min(max_threads, len(pending_lanes)) <= 1:
        yield from chain.from_iterable(map(process_lane, pending_lanes))
    else:
        yield from _run_lanes_concurrently(pending_lanes, max_threads, process_lane)


def _drain_queue(items: deque) -> Iterator:
    with suppress(IndexError):
        while True:
            yield items.popleft()


class _ConcurrencyLimiter:
    """Resizable semaphore with ``limit`` permits. If the limit drops, excess threads block before their next call."""

    def __init__(self):
        self.limit = 1
        self.taken = 0
        self._changed = threading.Condition()

    def take(self) -> None:
        with self._changed:
            self._changed.wait_for(lambda: self.taken < self.limit)
            self.taken += 1

    def leave(self) -> None:
        with self._changed:
            self.taken -= 1
            self._changed.notify()

    def give_way(self) -> None:
        if self.taken > self.limit:
            self.leave()
            self.take()

    def resize(self, limit: int) -> None:
        with self._changed:
            self._changed.notify(max(limit - self.taken, 0))
            self.limit = limit


def _run_lanes_concurrently(
    pending_lanes: deque[list[Record]],
    max_threads: int,
    process_lane: Callable[[list[Record]], Iterator[Record]],
) -> Iterator[Record]:
    results = deque()
    buffer_slots = threading.Semaphore(max_threads + RESULTS_AHEAD)
    stop_event = threading.Event()
    flush_event = threading.Event()
    limiter = _ConcurrencyLimiter()

    def run_worker() -> None:
        lane_results = chain.from_iterable(
            map(process_lane, _drain_queue(pending_lanes))
        )
        limiter.take()
        try:
            while (
                buffer_slots.acquire()
                and not stop_event.is_set()
                and (result := next(lane_results, None)) is not None
            ):
                results.append(result)
                if len(results) >= RESULTS_AHEAD:
                    flush_event.set()
                limiter.give_way()
        except BaseException:
            stop_event.set()
            raise
        finally:
            buffer_slots.release()
            limiter.leave()

    with ThreadPoolExecutor(max_threads) as pool:
        try:
            workers, window_start, window_cpu_start = (
                [pool.submit(run_worker)],
                time.monotonic(),
                time.process_time(),
            )
            while workers:
                poll_cpu_start = time.process_time()
                is_idle = (
                    not flush_event.wait(_IDLE_SECONDS)
                    and time.process_time() - poll_cpu_start < _IDLE_SECONDS / 2
                )
                flush_event.clear()
                finished_workers = [worker for worker in workers if worker.done()]
                for result in _drain_queue(results):
                    yield result
                    buffer_slots.release()
                for worker in finished_workers:
                    workers.remove(worker)
                    worker.result()
                if is_idle:
                    limiter.resize(min(2 * limiter.limit, max_threads))
                    workers += [
                        pool.submit(run_worker)
                        for _ in range(
                            min(limiter.limit - len(workers), len(pending_lanes))
                        )
                    ]
                if (elapsed := time.monotonic() - window_start) >= _BUSY_SECONDS:
                    if time.process_time() - window_cpu_start > _BUSY_SHARE * elapsed:
                        limiter.resize(max(limiter.taken // 2, 1))
                    window_start, window_cpu_start = (
                        time.monotonic(),
                        time.process_time(),
                    )
        finally:
            stop_event.set()
            buffer_slots.release(max_threads)
            limiter.resize(max_threads)
