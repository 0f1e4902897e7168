"""Compute corpus-wide n-gram counts for every token, without a row per token or a broadcast.

Documents are tokenised once into blocks of bounded size. Each block pre-aggregates its n-grams and
hash-partitions them into requests, one packed array per shard. Each shard sums the counts and responds
with the totals in request order. A block sends each n-gram once, however frequent it is.

With very many shards those arrays would shrink to single n-grams. A block therefore sends to at most
``FAN_OUT`` shards. In a larger corpus these are relays, which merge and forward many blocks' requests.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import (
    BLOCK_BYTES,
    lengths_to_bounds,
    chain_hashes,
    iter_single_row_batches,
    hash_words,
    flag_run_starts,
    split_words,
    iter_text_blocks,
)
from rosterloom.llm.steps import materialize_to_scratch, stored_step

FAN_OUT = 1024
# Sentinel hashes for the start and end of a document, which do not correspond to any word.
_START = np.uint64(0xA0761D6478BD642F)
_END = np.uint64(0xE7037ED1A0B428DB)
_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, trains array<boolean>, lengths array<long>, "
    "vocabulary binary, codes binary"
)
_REQUEST_SCHEMA = "asker long, shard long, grams binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, counts binary, types long"


class Block(NamedTuple):
    """The concatenated token hashes of a batch of documents. ``trains`` flags the training documents."""

    doc_ids: np.ndarray
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> "Block":
        tokens = unpack(row["vocabulary"])[unpack(row["codes"])]
        return cls(
            *(np.array(row[name]) for name in ("doc_ids", "trains", "lengths")), tokens
        )

    def previous(self, values: np.ndarray, fill_value: int | np.integer) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_bounds(self.lengths)[:-1]] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hash of the n-gram ending at each token, for n = 1, 2 and so on."""
        grams = tokens = self.tokens.astype(np.uint64)
        while True:
            yield grams
            grams = chain_hashes(self.previous(grams, _START), tokens)


def build_token_blocks(
    texts: DataFrame, block_bytes: int = 4 * BLOCK_BYTES
) -> DataFrame:
    """Tokenise ``(doc_id, text, trains)`` into blocks. Tokens are ASCII-lowercased words plus an end token."""
    return texts.mapInArrow(partial(_tokenise, block_bytes), _BLOCK_SCHEMA)


@stored_step
def corpus_counts(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return the training ``counts`` of the distinct n-grams per ``block`` and ``shard``, in hash order.

    The sum of ``types`` over all rows is the number of distinct n-grams in the training documents.
    """
    fan_out = min(shards, FAN_OUT)
    requests = blocks.mapInArrow(
        partial(_build_block_requests, order, fan_out), _REQUEST_SCHEMA
    )
    return _serve_count_requests(
        requests, fan_out, math.ceil(shards / fan_out)
    ).withColumnRenamed("asker", "block")


def unpack_response_counts(answers: pa.Table) -> np.ndarray:
    """Concatenate the counts from all responses to one block or relay, in hash order."""
    return np.concatenate(
        [unpack(part.as_py()) for part in answers.sort_by("shard")["counts"]]
    )


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with a byte shuffle followed by Zstandard."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into the smallest unsigned dtype that fits the values."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.column_stack(byte_planes).view(f"u{packed[0]}").ravel()


def _tokenise(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, block_bytes):
        words = split_words(pc.ascii_lower(block["text"]))
        yield pa.record_batch(
            {
                "block": block["doc_id"][:1],
                "doc_ids": [block["doc_id"].to_numpy()],
                "trains": [block["trains"].to_pylist()],
                "lengths": [np.diff(words.bounds) + 1],
                "vocabulary": [pack(np.append(hash_words(words.vocabulary), _END))],
                "codes": [
                    pack(
                        np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
                    )
                ],
            }
        )


def _serve_count_requests(
    requests: DataFrame, shards: int, relays_per_shard: int
) -> DataFrame:
    """Serve requests to ``shards`` hash ranges, each holding enough data for ``relays_per_shard`` tasks."""
    if relays_per_shard == 1:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_counts, _RESPONSE_SCHEMA
        )
    relay_id = F.col("shard") * relays_per_shard + F.pmod(
        F.xxhash64("asker"), F.lit(relays_per_shard)
    )
    requests_by_relay = materialize_to_scratch(
        requests.withColumn("relay", relay_id)
    ).groupBy("relay")
    fan_out = min(relays_per_shard, FAN_OUT)

    def forward_requests(asked: pa.Table) -> pa.Table:
        return pa.table(
            _partition_requests(
                asked["relay"][0], *_merge_requests(asked)[:2], shards * fan_out
            )
        )

    forwarded = materialize_to_scratch(
        requests_by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA)
    )
    responses = materialize_to_scratch(
        _serve_count_requests(
            forwarded, shards * fan_out, math.ceil(relays_per_shard / fan_out)
        )
    )
    return requests_by_relay.cogroup(responses.groupBy("asker")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _build_block_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_row_batches(batches):
        block = Block.from_row(row.to_pylist()[0])
        grams, inverse = np.unique(
            next(islice(block.ngrams(), order - 1, None)), return_inverse=True
        )
        counts = np.bincount(
            inverse[np.repeat(block.trains, block.lengths)], minlength=len(grams)
        )
        yield _partition_requests(row["block"][0], grams, counts, shards)


def _partition_requests(
    asker: pa.Scalar, grams: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition sorted n-grams and their counts into one request row per hash range."""
    shard_ids = ((grams >> 32) * shards >> 32).astype(np.int64)
    shard_starts = np.flatnonzero(flag_run_starts(shard_ids))
    return pa.record_batch(
        {
            "asker": pa.repeat(asker, len(shard_starts)),
            "shard": shard_ids[shard_starts],
            "grams": list(map(pack, np.split(grams, shard_starts[1:]))),
            "counts": list(map(pack, np.split(counts, shard_starts[1:]))),
        }
    )


def _merge_requests(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the requests' distinct n-grams, their summed counts, and each request's indexes into them."""
    grams, counts = (
        [unpack(part.as_py()) for part in asked[name]] for name in ("grams", "counts")
    )
    distinct_grams, inverse = np.unique(
        np.concatenate(grams, dtype=np.uint64), return_inverse=True
    )
    totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
    return (
        distinct_grams,
        totals,
        np.split(inverse, lengths_to_bounds(list(map(len, grams)))[1:-1]),
    )


def _aggregate_counts(asked: pa.Table) -> pa.Table:
    _, totals, request_indexes = _merge_requests(asked)
    return _build_responses(
        asked,
        [totals[indexes] for indexes in request_indexes],
        np.count_nonzero(totals),
    )


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    totals = unpack_response_counts(answers)
    num_types = answers["types"].to_numpy().sum()
    return _build_responses(
        asked, [totals[indexes] for indexes in _merge_requests(asked)[2]], num_types
    )


def _build_responses(
    asked: pa.Table, counts: list[np.ndarray], num_types: int
) -> pa.Table:
    columns = [
        asked["asker"],
        asked["shard"],
        list(map(pack, counts)),
        [int(num_types)] + [0] * (len(asked) - 1),
    ]
    return pa.table(columns, ["asker", "shard", "counts", "types"])
