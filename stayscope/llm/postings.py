"""Corpus-wide fingerprint lookups that do not shuffle document text.

Each slice of documents emits one posting per distinct fingerprint, hash-partitioned into buckets.
A bucket responds to postings whose fingerprint also occurs in other documents, and the responses
are routed back to their slices. A fingerprint therefore costs one posting per slice, regardless of
how many documents contain it, and both slices and buckets are bounded in size.

Postings are batched into compressed messages, at about ten bytes per posting. To avoid tiny
messages, each sender writes to at most ``FAN_OUT`` destinations. Beyond that many buckets (64 GB of
text), an intermediate shuffle is added; two shuffles cover enough buckets for 500 TB.
"""

import math
import pickle
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stayscope.llm.arrays import mix64, runs
from stayscope.llm.frames import (
    Columns,
    arrow_schema,
    to_record_batch,
    iter_text_slices,
)
from stayscope.session import get_shuffle_partitions

# Approximate amount of source text whose fingerprints go to one bucket.
BUCKET_BYTES = 8 << 20
FAN_OUT = 8192

_MESSAGE_SCHEMA = "bucket bigint, lane bigint, note_for bigint, parcel binary"
_SHAPE_FORMAT = "<BI"

SliceMetadata = list[tuple[int, bytes]]
"""Pairs of slice id and serialized slice state, shuffled with the postings so that text is read only once."""


class CorpusQuery(Protocol):
    """The three phases of a corpus query. Attributes and responses are matrices with one column per posting."""

    def ask(
        self, docs: pa.RecordBatch, slice_id: int
    ) -> tuple[np.ndarray, Sequence[np.ndarray], Any]:
        """Return a slice's distinct fingerprints, their integer attributes, and state arrays for :meth:`conclude`.

        ``slice_id`` is a hash that uniquely identifies the slice.
        """

    def answer(
        self, attributes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a bucket's postings grouped by fingerprint, return the indices to respond to and their responses."""

    def conclude(self, state: Any, responses: list[np.ndarray]) -> Columns:
        """Build a slice's result rows from its state and any responses it received."""


def _delta_encode(entries: np.ndarray) -> bytes:
    """Delta-encode and compress entries. Adjacent entries are similar, so deltas are mostly zero and compress well."""
    deltas = entries.copy(order="C")
    deltas[:, 1:] -= entries[:, :-1]
    return struct.pack(_SHAPE_FORMAT, *entries.shape) + pa.compress(
        deltas, "zstd", asbytes=True
    )


def _delta_decode(parcel: bytes) -> np.ndarray:
    shape = struct.unpack_from(_SHAPE_FORMAT, parcel)
    deltas = pa.decompress(
        parcel[struct.calcsize(_SHAPE_FORMAT) :], 8 * math.prod(shape), "zstd"
    )
    return np.frombuffer(deltas, np.int64).reshape(shape).cumsum(axis=1)


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, SliceMetadata]:
    rows = list(zip(messages["note_for"].to_pylist(), messages["parcel"].to_pylist()))
    entries = [
        _delta_decode(payload) for slice_id, payload in rows if slice_id is None
    ] or [np.zeros((1, 0), np.int64)]
    return np.concatenate(entries, axis=1), [row for row in rows if row[0] is not None]


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes entries to ``fan_out ** hops`` buckets by the hash in their first row, one radix digit per shuffle.

    Intermediate groups are salted with the ``lane`` column so that none is larger than a final bucket.
    """

    fan_out: int
    hops: int
    schema: pa.Schema

    @classmethod
    def to(cls, num_buckets: int) -> Self:
        hops = max(1, math.ceil(math.log(num_buckets, FAN_OUT)))
        return cls(
            math.ceil(num_buckets ** (1 / hops)), hops, arrow_schema(_MESSAGE_SCHEMA)
        )

    def send(
        self, entries: np.ndarray, metadata: SliceMetadata, sender_id: int, hop: int = 1
    ) -> pa.Table:
        """Build one sender's messages for a hop, preserving entry order within each bucket."""
        num_buckets = self.fan_out**hop
        salt = sender_id % self.fan_out ** (self.hops - hop)
        buckets = (entries[0] >> 24) % num_buckets
        order = np.argsort(
            (buckets // (num_buckets // self.fan_out)).astype(np.uint16), kind="stable"
        )
        buckets, entries = buckets[order], entries.take(order, axis=1)
        starts, lengths = runs(buckets)
        payloads = [
            _delta_encode(entries[:, start : start + length])
            for start, length in zip(starts, lengths)
        ]
        columns = {
            "bucket": buckets[starts].tolist()
            + [(slice_id >> 24) % num_buckets for slice_id, _ in metadata],
            "lane": [salt] * (len(payloads) + len(metadata)),
            "note_for": [None] * len(payloads) + [slice_id for slice_id, _ in metadata],
            "parcel": payloads + [state for _, state in metadata],
        }
        return pa.table(to_record_batch(columns, self.schema))

    def deliver(self, messages_df: DataFrame, hop: int = 1) -> GroupedData:
        """Shuffle messages through the remaining hops and group them by final bucket."""
        if hop == self.hops:
            return messages_df.groupBy("bucket")

        def forward(messages: pa.Table) -> pa.Table:
            return self.send(
                *_decode_messages(messages), messages["lane"][0].as_py(), hop + 1
            )

        return self.deliver(
            messages_df.groupBy("bucket", "lane").applyInArrow(
                forward, _MESSAGE_SCHEMA
            ),
            hop + 1,
        )


def _compute_responses(query: CorpusQuery, postings: np.ndarray) -> np.ndarray:
    """Return the responses to a bucket's postings in input order, each prefixed with its slice id."""
    order = np.argsort(postings[0])
    posting_idx, responses = query.answer(
        postings[2:].take(order, axis=1), *runs(postings[0, order])
    )
    posting_idx = order[posting_idx]
    return np.vstack([postings[1, posting_idx], responses]).take(
        np.argsort(posting_idx), axis=1
    )


def run_corpus_query(docs: DataFrame, query: CorpusQuery, result_ddl: str) -> DataFrame:
    """Run a corpus query over ``doc_id`` and ``text``. Each slice is passed to the query sorted by ``doc_id``."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    router = _ShuffleRouter.to(
        max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(text_bytes / BUCKET_BYTES),
        )
    )
    result_schema = arrow_schema(result_ddl)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            doc_slice for batch in batches for doc_slice in iter_text_slices(batch)
        )
        for slice_number, doc_slice in enumerate(
            slices, TaskContext.get().partitionId() << 32
        ):
            slice_id = mix64(np.array([slice_number])).view(np.int64).item()
            fingerprints, attributes, state = query.ask(doc_slice, slice_id)
            postings = np.stack(
                [
                    fingerprints.view(np.int64),
                    np.full(len(fingerprints), slice_id),
                    *attributes,
                ]
            )
            yield from router.send(
                postings, [(slice_id, pickle.dumps(state))], slice_id
            ).to_batches()

    def emit_responses(messages: pa.Table) -> pa.Table:
        postings, metadata = _decode_messages(messages)
        return router.send(
            _compute_responses(query, postings) if postings.size else postings,
            metadata,
            messages["bucket"][0].as_py(),
        )

    def build_results(messages: pa.Table) -> pa.Table:
        responses, metadata = _decode_messages(messages)
        results = (
            query.conclude(
                pickle.loads(state),
                [responses[1:, responses[0] == slice_id]] if responses.size else [],
            )
            for slice_id, state in metadata
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, result_schema) for columns in results],
            result_schema,
        )

    # Sort so that a retried task produces the same slices, even if its rows arrive in a different order.
    postings_df = (
        docs.select("doc_id", "text")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_postings, _MESSAGE_SCHEMA)
    )
    responses_df = router.deliver(postings_df).applyInArrow(
        emit_responses, _MESSAGE_SCHEMA
    )
    return router.deliver(responses_df).applyInArrow(build_results, result_ddl)
