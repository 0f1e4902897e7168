"""Scoring prompts with a hosted language model, through a function that the caller supplies."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from numbers import Integral
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rosterloom.errors import RosterError
from rosterloom.functions.logs import QUOTA_MARKERS
from rosterloom.operators.backlog import PAUSE_SECONDS
from rosterloom.operators.scoring import (
    get_answered_verdicts,
    resolve_fallback_verdicts,
)
from rosterloom.primitives.filesystem import HadoopPath, ExecutorFolder
from rosterloom.primitives.ordering import with_row_numbers
from rosterloom.sources.append_log import AppendLog

# Subfolders of a journal that readers of the log pass over.
_STAGING, _STOPS = "_staging", "_stops"
# Lanes start one after another and end on a long pause, which only pays if each has some sites to score.
_MIN_SITES_PER_WORKER = 16


class Reply(NamedTuple):
    """A model's answer. A ``text`` of None means that it was withheld or could not be read."""

    text: str | None
    finish_reason: str | None = None
    prompt_tokens: int | None = None
    output_tokens: int | None = None


# Takes a model name and a prompt, and raises if the call fails.
CompletionFn = Callable[[str, str], Reply | str | None]


class LiveScorer:
    """Sends prompts to the ``models`` in fallback order and appends every call to ``call_log``.

    ``lanes`` tasks call the service at once. They share one rate limit: together they start one
    site per ``pause_seconds`` at most. A lane commits a site's calls to the log before it goes on, so
    a lost task or job costs only the calls under way. A repeated task reads them back, and a later
    run finds the answers with ``paid_verdicts``. ``call_log`` must be a folder that executors share.

    By default there are as many lanes as the session runs tasks at once, or fewer for a small wave.
    """

    def __init__(
        self,
        complete: CompletionFn,
        models: DataFrame,
        call_log: str,
        pause_seconds: float = PAUSE_SECONDS,
        lanes: int | None = None,
    ):
        if not callable(complete):
            raise RosterError("A scorer needs a function of a model name and a prompt.")
        ranked = sorted(models.select("fallback_rank", "model_name").collect())
        self.log = AppendLog(models.sparkSession, call_log, "model_calls")
        self._models = models
        self._service = _ServiceConfig(
            complete, [name for _, name in ranked], pause_seconds
        )
        self._lanes = lanes
        self._run_id = time.time_ns() // 1000

    def paid_verdicts(self, sites: DataFrame) -> DataFrame:
        return get_answered_verdicts(sites, self.log.read())

    def score(self, requests: DataFrame, stop_at_quota: bool = False) -> DataFrame:
        lanes = self._lanes or _default_worker_count(requests)
        schema = self.log.read().schema
        service = replace(self._service, lanes=lanes)
        queue = with_row_numbers(
            requests.select("position", "website", "prompt"),
            ["position"],
            "turn",
            start=0,
        )
        queue = queue.repartitionById(
            lanes, (F.col("turn") % lanes).cast("int")
        ).sortWithinPartitions("turn")

        def call(journal: str, first_id: int) -> DataFrame:
            for name in (_STAGING, _STOPS):
                HadoopPath(queue.sparkSession, f"{journal}/{name}").make_folder()
            ids = self._run_id, first_id
            lane = _ScoringWorker(
                service, journal, to_arrow_schema(schema), *ids, stop_at_quota
            )
            return queue.mapInArrow(lane.work, schema)

        return resolve_fallback_verdicts(self.log.append_journalled(call), self._models)


@dataclass(frozen=True)
class _ServiceConfig:
    """The models, and the pace at which they may be called."""

    complete: CompletionFn
    models: Sequence[str]
    pause_seconds: float
    lanes: int = 1

    def try_models(self, prompt: str) -> Iterator[dict]:
        """Call each model once until one replies or the quota runs out."""
        for model in self.models:
            call = {"model_name": model, "called_at": datetime.now(UTC)}
            started = time.monotonic()
            reply, error_text = self._call(model, prompt)
            call |= {
                "latency_ms": round(1000 * (time.monotonic() - started)),
                "error_text": error_text,
            }
            yield call | dict(zip(("response", *Reply._fields[1:]), reply))
            if error_text is None or _is_quota_exhausted(call):
                return

    def _call(self, model: str, prompt: str) -> tuple[Reply, str | None]:
        try:
            answer = self.complete(model, prompt)
            reply = Reply(*answer) if isinstance(answer, tuple) else Reply(answer)
        except Exception as error:
            return Reply(None), _sanitize_text(str(error))
        if not isinstance(reply.text, str | None):
            return Reply(None, f"unreadable {type(reply.text).__name__}"), None
        counts = map(_sanitize_token_count, (reply.prompt_tokens, reply.output_tokens))
        return (
            Reply(
                _sanitize_text(reply.text), _sanitize_text(reply.finish_reason), *counts
            ),
            None,
        )


@dataclass(frozen=True)
class _ScoringWorker:
    """One task's share of a wave. Sites have a ``turn`` in the wave, which names their journal files.

    With ``stop_at_quota``, a quota error leaves a marker at which every lane gives up all later turns.
    """

    service: _ServiceConfig
    journal: str
    schema: pa.Schema
    run_id: int
    first_id: int
    stop_at_quota: bool

    def work(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        journal = ExecutorFolder(self.journal)
        time.sleep(self.service.pause_seconds * TaskContext.get().partitionId())
        for request in (request for batch in batches for request in batch.to_pylist()):
            name = f"{request['turn']}.parquet"
            if journal.has(name):
                calls = pq.read_table(pa.BufferReader(journal.read(name)))
            elif any(int(turn) <= request["turn"] for turn in journal.names(_STOPS)):
                return
            else:
                calls = self._score_site(journal, name, request)
            yield from calls.to_batches()

    def _score_site(
        self, journal: ExecutorFolder, name: str, request: dict
    ) -> pa.Table:
        first_id = self.first_id + request["turn"] * len(self.service.models)
        calls = [
            call
            | {"call_id": call_id, "run_id": self.run_id, "website": request["website"]}
            for call_id, call in enumerate(
                self.service.try_models(request["prompt"]), first_id
            )
        ]
        table = pa.Table.from_pylist(calls, self.schema)
        file = pa.BufferOutputStream()
        pq.write_table(table, file)
        journal.write(name, file.getvalue(), _STAGING)
        if self.stop_at_quota and any(map(_is_quota_exhausted, calls)):
            journal.write(f"{_STOPS}/{request['turn']}", b"", _STAGING)
        else:
            time.sleep(self.service.pause_seconds * self.service.lanes)
        return table


def _default_worker_count(requests: DataFrame) -> int:
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    return max(min(parallelism, requests.count() // _MIN_SITES_PER_WORKER), 1)


def _is_quota_exhausted(call: dict) -> bool:
    return any(marker in (call["error_text"] or "").lower() for marker in QUOTA_MARKERS)


def _sanitize_token_count(value: object) -> int | None:
    """A count that fits the log's 32-bit columns; anything else is unknown."""
    return int(value) if isinstance(value, Integral) and 0 <= value < 1 << 31 else None


def _sanitize_text(value: object) -> str | None:
    """The value as text without the half characters that a truncated answer can end in."""
    return None if value is None else str(value).encode(errors="replace").decode()
