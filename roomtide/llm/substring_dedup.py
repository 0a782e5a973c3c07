"""Remove passages that have occurred before, found through fixed-block anchors.

Cut every text into non-overlapping blocks of half a window. The first occurrence of a repeated window holds one whole
block, so a later occurrence holds a rolling run of words that equals an indexed block.

1. Probe: every rolling run is looked up among the blocks. Only four bytes per run are shuffled.
2. Extend: each hit, and the block that it hit, grows to both sides in every way that makes a window. Extensions are
   matched by content and not pair by pair, so a block that a million texts share costs a million steps.
3. Chain: extensions that continue each other join into maximal repeats, whose words are cut.

Texts are dealt into lanes, and keys into buckets, both of fixed size and so more numerous the larger the corpus is.
A lane sends each distinct key once, which keeps a passage in a third of all texts from crowding its bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomtide.llm.arrays import (
    byte_view,
    hash_pair,
    counts_to_offsets,
    pack,
    concat_ranges,
    runs,
    mix64,
    unpack,
)
from roomtide.llm.frames import column, columns_except, save
from roomtide.llm.words import Words, ngram_hashes, split_words
from roomtide.session import shuffle_partitions

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long, source_start: long>>"
)
_ANCHORS_SCHEMA = "lane long, bucket long, anchors binary"
_SOURCES_SCHEMA = "lane long, bucket long, keys binary, ids binary, starts binary"
_WINDOWS_SCHEMA = f"{_SOURCES_SCHEMA}, repeated binary"

# The low two bits of an anchor, as a lane reports it.
_IS_BLOCK, _IS_REPEATED = 1, 2
_MAX_DOC_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    lane_bytes: int = 4 << 20,
) -> DataFrame:
    """Cut each word that lies in a `window` of words which also starts earlier: at a smaller id, or in the same text.

    Words are runs of anything but ASCII white space, compared unchanged, and windows are judged on the input. Gives
    every row with its `text` cut, each removed word taking the white space after it along. Adds `n_words`, `n_removed`
    and `repeats`: spans of words with the id and start of their first occurrence. If that is in the same text, a span
    goes on while the words agree. If it is in another, a new span also begins where a still earlier one takes over.

    Null and empty texts have no words and stay as they are; long ones are read whole. A null id counts as the greatest.
    Between rows of one id only the start decides, so repeated rows do not cut each other. An empty table stays empty.
    Other columns pass through, except those that the new ones replace.

    Windows are matched by 64 bits of hash within a bucket of about a million, so about one in 10^13 is cut in error at
    any corpus size. A task needs some thirty times `lane_bytes` of memory; larger lanes shuffle fewer rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    result = StructType.fromDDL(_RESULT_SCHEMA)
    rows = docs.select(
        coalesce(column(doc_id).cast("long"), lit(_MAX_DOC_ID)).alias("id"),
        column(text).cast("string").alias("text"),
        struct(*columns_except(docs, [text, *result.names[1:]])).alias("others"),
    )
    (size,) = rows.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()
    count = max((size or 0) // lane_bytes + 1, shuffle_partitions(docs.sparkSession))
    rows = rows.withColumn("lane", pmod(xxhash64("id", "text"), lit(count)))

    def probe(key: tuple, texts: pa.Table) -> pa.Table:
        return _Lane.read(texts, window, count).probe(key)

    def extend(key: tuple, texts: pa.Table, hits: pa.Table) -> pa.Table:
        return _Lane.read(texts, window, count).extend(key, hits)

    def cut(texts: pa.Table, sources: pa.Table) -> pa.Table:
        return _Lane.read(texts, window, count).cut(texts, sources)

    probes = rows.drop("others").groupBy("lane").applyInArrow(probe, _ANCHORS_SCHEMA)
    hits = save(
        probes.groupBy("bucket").applyInArrow(_find_anchor_matches, _ANCHORS_SCHEMA)
    )
    # Both steps take the same columns of `rows`, so that they share one shuffle.
    windows = (
        rows.groupBy("lane")
        .cogroup(hits.groupBy("lane"))
        .applyInArrow(extend, _WINDOWS_SCHEMA)
    )
    sources = windows.groupBy("bucket").applyInArrow(
        _find_first_occurrences, _SOURCES_SCHEMA
    )
    with_others = StructType([rows.schema["others"], *result])
    kept = (
        rows.groupBy("lane")
        .cogroup(sources.groupBy("lane"))
        .applyInArrow(cut, with_others)
    )
    flat = kept.select("others.*", col("text").alias(text), *result.names[1:])
    return flat.select(*columns_except(docs, result.names[1:]), *result.names[1:])


@dataclass(frozen=True)
class _Lane:
    """For every word of a lane: its text's id, its place there, the words left from it on, and its run's hash."""

    window: int
    block: int
    buckets: int
    words: Words
    ids: np.ndarray
    places: np.ndarray
    remaining: np.ndarray
    hashes: np.ndarray

    @classmethod
    def read(cls, texts: pa.Table, window: int, buckets: int) -> "_Lane":
        block = (window + 1) // 2
        words = split_words(texts["text"])
        places = concat_ranges(0, words.counts).astype(np.int32)
        remaining = np.repeat(words.counts.astype(np.int32), words.counts) - places
        ids = np.repeat(texts["id"].to_numpy(), words.counts)
        return cls(
            window,
            block,
            buckets,
            words,
            ids,
            places,
            remaining,
            ngram_hashes(words.hashes, block),
        )

    def probe(self, key: tuple) -> pa.Table:
        """Each distinct run of a block's length, marked if it is a block here and if it recurs here."""
        at, anchors = self._anchors()
        anchors = np.sort(anchors | (self.places[at] % self.block == 0))
        starts, counts = runs(anchors >> 2)
        distinct = anchors[starts + counts - 1] | (counts > 1) * np.uint64(_IS_REPEATED)
        return _pack_shuffle_rows(
            "lane", key, "bucket", distinct >> 32, anchors=distinct.astype(np.uint32)
        )

    def extend(self, key: tuple, hits: pa.Table) -> pa.Table:
        """The distinct windows that reach from a hit to both sides, each with its first place in this lane."""
        at, anchors = self._anchors()
        hit_anchors, counts = unpack(hits["anchors"], np.uint32)
        hit_anchors = (
            np.repeat(hits["bucket"].to_numpy().astype(np.uint64) << 32, counts)
            | hit_anchors
        )
        is_hit = np.zeros(len(self.ids), bool)
        is_hit[at] = pc.is_in(anchors, pa.array(hit_anchors)).to_numpy(
            zero_copy_only=False
        )
        leads_to_hit = _coverage_mask(is_hit[::-1], self.block)[::-1]
        at = np.flatnonzero(leads_to_hit & (self.remaining >= self.window))

        head, tail = self._halves(at)
        keys = hash_pair(head, tail)
        order, starts, counts, ids, places = _first_occurrence_per_key(
            keys, self.ids[at], self.places[at]
        )
        one = order[starts]
        buckets = hash_pair(mix64(tail[one]), head[one]) % self.buckets
        return _pack_shuffle_rows(
            "lane",
            key,
            "bucket",
            buckets,
            keys=keys[one],
            ids=ids,
            starts=places,
            repeated=counts > 1,
        )

    def cut(self, texts: pa.Table, sources: pa.Table) -> pa.Table:
        """The texts without the windows whose first place is an earlier one."""
        keys, ids, places, _ = _unpack_windows(sources)
        at = np.flatnonzero(self.remaining >= self.window)
        source = (
            pc.index_in(hash_pair(*self._halves(at)), pa.array(keys))
            .fill_null(-1)
            .to_numpy()
        )
        at, source = at[source >= 0], source[source >= 0]
        is_later = (ids[source] != self.ids[at]) | (places[source] != self.places[at])
        at, source = at[is_later], source[is_later]

        starts_repeat = np.zeros(len(self.ids), bool)
        starts_repeat[at] = True
        is_removed = _coverage_mask(starts_repeat, self.window)
        return pa.table(
            {
                "others": texts["others"],
                "text": _remove_words(texts["text"], self.words, is_removed),
                "n_words": self.words.counts,
                "n_removed": np.diff(
                    counts_to_offsets(is_removed)[counts_to_offsets(self.words.counts)]
                ),
                "repeats": self._chain(at, ids[source], places[source]),
            }
        ).combine_chunks()

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Where runs start, and each as its bucket above 30 bits of hash. A false hit only costs an extension."""
        at = np.flatnonzero(
            (self.remaining >= self.block)
            & (self.places + self.remaining >= self.window)
        )
        hashes = self.hashes[at]
        return (
            at,
            (hashes >> 32) * self.buckets & 0xFFFFFFFF00000000 | hashes & 0xFFFFFFFC,
        )

    def _halves(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.hashes[at], self.hashes[at + self.window - self.block]

    def _chain(
        self, at: np.ndarray, source_ids: np.ndarray, source_starts: np.ndarray
    ) -> pa.Array:
        """Join the windows that follow each other both here and in their source, and list them by text."""
        breaks = self.places[at] == 0
        breaks[:1] = True
        breaks[1:] |= (
            (np.diff(at) != 1)
            | (source_ids[1:] != source_ids[:-1])
            | (np.diff(source_starts) != 1)
        )
        first = np.flatnonzero(breaks)
        lengths = np.diff(first, append=len(at)) + self.window - 1
        shifts = (self.places[at[first]] - source_starts[first]) * (
            source_ids[first] == self.ids[at[first]]
        )
        lengths = self._extend_within_texts(at[first], lengths, shifts)
        first = first[lengths > 0]
        lengths = lengths[lengths > 0]
        fields = (
            self.places[at[first]],
            lengths,
            source_ids[first],
            source_starts[first],
        )
        names = ["start", "length", "source_id", "source_start"]
        repeats = pa.StructArray.from_arrays(
            [field.astype(np.int64) for field in fields], names
        )
        by_text = np.searchsorted(at[first], counts_to_offsets(self.words.counts))
        return pa.ListArray.from_arrays(by_text.astype(np.int32), repeats)

    def _extend_within_texts(
        self, starts: np.ndarray, lengths: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Lengthen the spans that repeat their own text `shifts` words earlier. Those they swallow get length 0."""
        words, lengths = self.words.hashes, lengths.copy()
        runs_on = np.diff(starts) == lengths[:-1] - self.window + 1
        ends, done = starts + lengths, 0
        for span in np.flatnonzero(runs_on & (shifts[:-1] > 0)).tolist():
            if span < done:
                continue
            end = starts[span]
            shift = shifts[span]
            limit = starts[span] + self.remaining[starts[span]]
            while end < limit:
                ahead = min(2 * end - starts[span] + self.window, limit)
                if len(
                    differing := np.flatnonzero(
                        words[end:ahead] != words[end - shift : ahead - shift]
                    )
                ):
                    limit = end + differing[0]
                end = min(ahead, limit)
            done = np.searchsorted(ends, end, "right")
            lengths[span], lengths[span + 1 : done] = (
                max(lengths[span], end - starts[span]),
                0,
            )
        return lengths


def _find_anchor_matches(key: tuple, probes: pa.Table) -> pa.Table:
    """Tell each lane which of its runs equal a block and occur in more than one place."""
    anchors, sent = unpack(probes["anchors"], np.uint32)
    ordered = np.sort(anchors)
    starts, counts = runs(ordered >> 2)
    marks = np.bitwise_or.reduceat(ordered, starts)
    shared = ordered[
        starts[(marks & _IS_BLOCK > 0) & ((marks & _IS_REPEATED > 0) | (counts > 1))]
    ]
    is_hit = pc.is_in(anchors >> 2, pa.array(shared >> 2)).to_numpy(
        zero_copy_only=False
    )
    lanes = np.repeat(probes["lane"].to_numpy(), sent)
    return _pack_shuffle_rows(
        "bucket", key, "lane", lanes[is_hit], anchors=anchors[is_hit] >> 2 << 2
    )


def _find_first_occurrences(key: tuple, windows: pa.Table) -> pa.Table:
    """Tell each lane that holds a later occurrence of a window where the first one is."""
    keys, ids, places, lanes = _unpack_windows(windows)
    repeated, _ = unpack(windows["repeated"], bool)
    order, _, counts, first_ids, first_places = _first_occurrence_per_key(
        keys, ids, places
    )
    first_ids = np.repeat(first_ids, counts)
    first_places = np.repeat(first_places, counts)
    told = repeated[order] | (ids[order] != first_ids) | (places[order] != first_places)
    asked = order[told]
    return _pack_shuffle_rows(
        "bucket",
        key,
        "lane",
        lanes[asked],
        keys=keys[asked],
        ids=first_ids[told],
        starts=first_places[told],
    )


def _first_occurrence_per_key(
    keys: np.ndarray, ids: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, ...]:
    """An order by key, each key's start and count in it, and each key's least id with its least place there."""
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    first_ids = np.minimum.reduceat(ids[order], starts)
    in_first = np.where(
        ids[order] == np.repeat(first_ids, counts),
        places[order],
        np.iinfo(places.dtype).max,
    )
    return order, starts, counts, first_ids, np.minimum.reduceat(in_first, starts)


def _pack_shuffle_rows(
    sender: str, key: tuple, receiver: str, receivers: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """One row from a lane to each bucket, or from a bucket to each lane, with all its values packed."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
    starts, counts = runs(receivers[order])
    address = {
        sender: np.full(len(starts), key[0].as_py()),
        receiver: receivers[order[starts]].astype(np.int64),
    }
    return pa.table(
        address
        | {
            name: pack(values[order], counts_to_offsets(counts))
            for name, values in fields.items()
        }
    )


def _unpack_windows(rows: pa.Table) -> tuple[np.ndarray, ...]:
    keys, counts = unpack(rows["keys"], np.uint64)
    (ids, _), (places, _) = unpack(rows["ids"], np.int64), unpack(
        rows["starts"], np.int32
    )
    return keys, ids, places, np.repeat(rows["lane"].to_numpy(), counts)


def _coverage_mask(marks: np.ndarray, width: int) -> np.ndarray:
    """Which places lie in the `width` places from a mark on."""
    totals = np.cumsum(marks, dtype=np.int32)
    totals[width:] -= totals[:-width].copy()
    return totals > 0


def _remove_words(
    texts: pa.ChunkedArray, words: Words, is_removed: np.ndarray
) -> pa.ChunkedArray:
    data, offsets = byte_view(texts)
    ends = np.minimum(
        np.append(words.byte_starts, len(data))[1:],
        np.repeat(offsets[1:], words.counts),
    )
    starts = words.byte_starts[is_removed]
    ends = ends[is_removed]
    stretches = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept = data[np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)]
    removed_before = counts_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return pc.if_else(
        texts.is_valid(), pack(kept, offsets - removed_before).view(pa.string()), None
    )
