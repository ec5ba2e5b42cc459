"""Pack documents, in order, into training sequences of a fixed length.

Documents are tokenized and laid end to end. Where one sequence ends and the next begins is
chosen by dynamic programming over document and sentence ends: the cost of a plan is its
padding plus a charge for every cut inside a document. The best previous cut is the minimum
over a window that only moves forward, which a monotone queue gives in constant time.

Each input partition is packed by itself, so nothing is shuffled and a lost task is redone
alone with the same result.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .bpe import PairEncoder, pair_encoder
from .textarrays import SMALL_CHUNK_BYTES, frees_memory, text_chunks

#: Charges in tokens of padding: for a sequence as such, for a cut between two sentences of
#: a document, and for a cut inside a sentence. The last are allowed in long sentences only,
#: some tokens apart.
SEQUENCE_COST, SENTENCE_COST, FORCED_COST = 32, 4, 64
LONG_SENTENCE = 64

#: Sequences planned together; the last two are planned again with what follows.
PLANNED_SEQUENCES = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def choose_cuts(ends: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """Cut positions of the cheapest plan that covers (0, ends[-1]].

    ``ends`` are the allowed cuts, ascending, at most ``window`` apart, and ``costs`` what
    each cut costs. A sequence is padded to ``window`` unless its length is a power of two.
    """
    places = np.r_[0, ends]
    exact: dict[int, list[int]] = {}
    size = 1
    while size < window:
        at = np.searchsorted(places, places - size)
        for j in np.flatnonzero((places[at] == places - size) & (places >= size)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
        size *= 2
    where, charge = places.tolist(), [0, *costs.tolist()]
    best, previous = [0] * len(where), [0] * len(where)
    queue: deque[tuple[int, int]] = deque()
    for j in range(1, len(where)):
        value = best[j - 1] + where[j - 1]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j - 1))
        while where[queue[0][1]] < where[j] - window:
            queue.popleft()
        cost, chosen = queue[0][0] + window - where[j], queue[0][1]
        for i in exact.get(j, ()):
            if best[i] < cost:
                cost, chosen = best[i], i
        best[j], previous[j] = cost + charge[j] + SEQUENCE_COST, chosen
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = previous[j]
    return cuts[::-1]


def _split_tail(cuts: list[int], window: int) -> list[int]:
    """Give the last, partly filled sequence as unpadded ones whose lengths are powers of two."""
    start, end = cuts[-2] if len(cuts) > 1 else 0, cuts[-1]
    rest = end - start
    if window - rest <= rest.bit_count() * (SEQUENCE_COST + FORCED_COST):
        return cuts
    out = cuts[:-1]
    while rest:
        step = 1 << (rest.bit_length() - 1)
        start, rest = start + step, rest - step
        out.append(start)
    return out


class _Line:
    """Tokens of consecutive documents that are not packed yet."""

    def __init__(self, window: int, is_end: np.ndarray, first_id: int):
        self.window, self.is_end, self.next_id = window, is_end, first_id
        self.ids = np.empty(0, np.int32)
        self.docs: list[tuple] = []  # doc_id, tokens of it packed before, tokens in all
        self.stops = np.empty(0, np.int64)

    def add(self, doc_ids: list, ids: np.ndarray, stops: np.ndarray) -> None:
        self.docs += zip(doc_ids, [0] * len(doc_ids), np.diff(np.r_[0, stops]).tolist(), strict=True)
        self.stops = np.r_[self.stops, stops + len(self.ids)]
        self.ids = np.r_[self.ids, ids]

    def _allowed(self) -> tuple[np.ndarray, np.ndarray]:
        sentence = np.flatnonzero(self.is_end[self.ids]) + 1
        ends = np.unique(np.r_[sentence, self.stops])
        gaps = np.diff(np.r_[0, ends])
        step = min(LONG_SENTENCE, self.window)
        forced = [np.arange(ends[i] - gaps[i] + step, ends[i], step) for i in np.flatnonzero(gaps > step)]
        cost = np.where(np.isin(ends, self.stops), 0, SENTENCE_COST)
        places = np.concatenate([ends, *forced])
        cost = np.concatenate([cost, np.full(len(places) - len(ends), FORCED_COST)])
        order = np.argsort(places, kind="stable")
        return places[order], cost[order]

    def pack(self, last: bool) -> pa.RecordBatch | None:
        """Pieces of all sequences that are final; with ``last``, of all there are."""
        if not len(self.ids):
            return None
        cuts = choose_cuts(*self._allowed(), self.window)
        cuts = _split_tail(cuts, self.window) if last else cuts[:-2]
        if not cuts:
            return None
        cut = np.array(cuts)
        stops = np.unique(np.r_[cut, self.stops[self.stops < cut[-1]]])
        starts = np.r_[0, stops[:-1]]
        doc = np.searchsorted(self.stops, starts, "right")
        row = np.searchsorted(cut, starts, "right")
        doc_start = np.r_[0, self.stops][doc]
        before = np.array([d[1] for d in self.docs], np.int64)
        total = np.array([d[2] for d in self.docs], np.int64)
        ids = self.ids.astype("<u4")
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([self.docs[i][0] for i in doc.tolist()], pa.int64()),
                pa.array(starts - doc_start + before[doc]),
                pa.array(stops - starts),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.int64()),
                pa.array(total[doc]),
                pa.array(row + self.next_id),
                pa.array(starts - np.r_[0, cut][row]),
            ],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )
        self.next_id += len(cut)
        done = int(np.searchsorted(self.stops, cut[-1], "right"))
        if done < len(self.docs):
            doc_id, packed, tokens = self.docs[done]
            packed += int(cut[-1]) - (int(self.stops[done - 1]) if done else 0)
            self.docs = [(doc_id, packed, tokens), *self.docs[done + 1 :]]
        else:
            self.docs = []
        self.stops = self.stops[done:] - cut[-1]
        self.ids = self.ids[cut[-1] :]
        return out


def _sentence_ends(encoder: PairEncoder) -> np.ndarray:
    """For each token id, whether a sentence may end with it."""
    names = [n.decode().removesuffix(encoder.suffix) for n in encoder.names]
    return np.array([n.endswith((".", "!", "?")) for n in names])


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    A document is its tokens and then ``end_id``; a null or empty text is ``end_id`` alone.
    Every token lies in exactly one piece: ``start`` counts the document's tokens before it,
    ``offset`` those before it in its sequence. Repeated rows are packed as often as they
    stand; a null doc_id stays null; other columns are ignored. Sequence ids are unique, not
    consecutive.
    """

    @frees_memory
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(vocabulary)
        line = _Line(window, _sentence_ends(encoder), TaskContext.get().partitionId() << 32)
        for chunk in text_chunks(batches):
            for part in text_chunks([chunk], size=SMALL_CHUNK_BYTES):
                ids, at = encoder.encode(part.column("text"))
                with_end = np.insert(ids, at[1:], end_id)
                line.add(part.column("doc_id").to_pylist(), with_end, at[1:] + np.arange(1, len(at)))
            if len(line.ids) >= PLANNED_SEQUENCES * window and (packed := line.pack(last=False)) is not None:
                yield packed
        if (packed := line.pack(last=True)) is not None:
            yield packed

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
