"""Language-model scores by context-tree weighting over bytes and words.

Each byte is eight binary choices. A choice is predicted from the bytes before it by
Krichevsky-Trofimov estimates for every context depth from none to three bytes. The
estimates are mixed with the weights of the context tree: a node's weight is the share of its
own estimate in the weighted probability of everything seen below it. Context bytes count by
their low five bits, which tell letters apart, so there are at most 2**15 such contexts.

The deepest contexts are whole words, and grow with the corpus. A word's chance without
context mixes its own frequency with the chance of its bytes; after a word, the words seen
there and that chance count one half each. The most frequent words and their counts travel to
every task. Each place of another word goes to the task that has all places of that word,
which counts it and its pairs; the counts return to the text, where its score is added up.

Each word of a text is closed by a blank and the text by an end mark before scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .textarrays import SPACE, lower_ascii, mix, text_chunks, utf8, word_hashes, words

#: Bytes of context, and symbols that each is reduced to.
DEPTH, SYMBOLS = 3, 32
CONTEXTS = SYMBOLS**DEPTH
END = 10

#: The most frequent words travel to every task, named by ranks of so many bits; the places of
#: all others are shuffled to meet their counts.
RANK_BITS = 17
COMMON_WORDS = 1 << RANK_BITS

#: Pairs of the very most frequent words are counted first and travel to every task, so no
#: other pair has more than one in HOT_WORDS of all places.
HOT_WORDS = 1 << 10

#: Bytes of text whose pairs of words one task counts.
BUCKET_BYTES = 32_000_000

#: Log10 chances of words are shuffled in this unit, so that half-precision numbers hold those
#: of the longest words a text can have, and others to a thousandth.
CHANCE_UNIT = 1 << 14

#: Key of the end token among word hashes.
_END_KEY = 0

_COUNTS = "kind string, key long, n long"


def _stream(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as scored bytes, where each text begins (one more entry), and where each of its
    words and its end mark do. Three end marks stand before each text; the first of them
    closes the text before."""
    closed = np.r_[0, np.cumsum(ends - starts + 1)]
    bounds = closed[first] + DEPTH * np.arange(1, len(first) + 1)
    text = np.repeat(np.arange(1, len(first)), np.diff(first))
    begins = closed[:-1] + DEPTH * text
    stream = np.zeros(bounds[-1], np.uint8)
    stream[np.subtract.outer(bounds, np.arange(1, DEPTH + 1)).ravel()] = END
    stream[begins + ends - starts] = 32
    stream[stream == 0] = data[~SPACE[data]]
    return stream, bounds, np.insert(begins, first[1:], bounds[1:] - DEPTH)


def _contexts(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and byte of each place from the fourth on."""
    low = (stream & (SYMBOLS - 1)).astype(np.int32)
    return (low[:-3] * SYMBOLS + low[1:-2]) * SYMBOLS + low[2:-1], stream[3:]


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts over all whole texts: of words (kind 'word', by hash; the end token is 0) and of
    bytes in their contexts (kind 'byte'). Tasks add up their own part before the shuffle."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros((CONTEXTS, 256), np.uint32)
        held: list[pd.Series] = []
        texts = 0

        def rows(kind: str, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], ["kind", "key", "n"])

        for chunk in text_chunks(batches):
            data, offsets = utf8(chunk.column("text"))
            data = lower_ascii(data)
            starts, ends, first = words(data, offsets)
            codes, keys = pd.factorize(word_hashes(data, starts, ends).view(np.int64))
            held.append(pd.Series(np.bincount(codes, minlength=len(keys)), keys))
            texts += len(chunk)
            stream, bounds, _ = _stream(data, starts, ends, first)
            places = np.ones(len(stream), bool)
            places[np.add.outer(bounds, -np.arange(1, DEPTH)).ravel()] = False
            context, byte = _contexts(stream)
            np.add.at(contexts.reshape(-1), (context * 256 + byte)[places[3:]], np.uint32(1))
            if sum(map(len, held)) > 2_000_000:
                held = [pd.concat(held).groupby(level=0).sum()]
                if len(held[0]) > 1_000_000:
                    yield rows("word", held[0].index.to_numpy(), held[0].to_numpy())
                    held = []
        if texts:
            whole = pd.concat([*held, pd.Series([texts], [_END_KEY])]).groupby(level=0).sum()
            yield rows("word", whole.index.to_numpy(), whole.to_numpy())
            seen = np.flatnonzero(contexts)
            yield rows("byte", seen, contexts.reshape(-1)[seen])

    return docs.select("text").mapInArrow(count, _COUNTS).groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 8 on."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _bit_counts(bytes_seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often bit 0 and bit 1 followed each bit prefix (1 to 255) of the next byte."""
    tree = np.zeros((len(bytes_seen), 512))
    tree[:, 256:] = bytes_seen
    for level in (128, 64, 32, 16, 8, 4, 2, 1):
        tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level : 2] + tree[:, 2 * level + 1 : 4 * level : 2]
    return tree[:, 0::2], tree[:, 1::2]


def _own_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of that many zeros and ones."""
    out = np.zeros(zeros.shape)
    seen = zeros + ones > 0
    a, b = zeros[seen], ones[seen]
    out[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return out


def weigh_contexts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of the next byte (columns), and for each context the row that has
    them; from the counts of bytes (columns) in contexts (rows)."""
    levels = [counts]
    for _ in range(DEPTH):
        levels.append(levels[-1].reshape(SYMBOLS, -1, 256).sum(0, dtype=np.float64))

    # From the deepest contexts up: the weighted probability of what was seen below each node.
    below = np.zeros((len(levels[1]), 256))
    full = np.flatnonzero(counts.any(1))
    for i in range(0, len(full), 4096):
        some = full[i : i + 4096]
        np.add.at(below, some % len(below), _own_probability(*_bit_counts(counts[some])))
    stops, estimates = [], []
    for seen in levels[1:]:
        zeros, ones = _bit_counts(seen)
        here = _own_probability(zeros, ones)
        stops.append((1 / (1 + np.exp(np.clip(below - here, -700, 700)))).astype(np.float32))
        # The chances of both bits are kept: next to a chance near 1 the other is lost in rounding.
        estimates.append([((bit + 0.5) / (zeros + ones + 1)).astype(np.float32) for bit in (zeros, ones)])
        if len(seen) > 1:
            below = (np.logaddexp(here, below) - np.log(2)).reshape(SYMBOLS, -1, 256).sum(0)

    # Down again for each seen context, and for one unseen context in place of its unseen
    # siblings, which all have the same estimates.
    seen = counts.any(1)
    unseen = np.flatnonzero(~seen)
    siblings, at = np.unique(unseen % len(levels[1]), return_index=True)
    chosen = np.r_[np.flatnonzero(seen), unseen[at]]
    row = np.zeros(len(counts), np.int32)
    row[seen] = np.arange(seen.sum())
    row[unseen] = seen.sum() + np.searchsorted(siblings, unseen % len(levels[1]))
    out = np.empty((len(chosen), 256), np.float32)
    for i in range(0, len(chosen), 1024):
        some = chosen[i : i + 1024]
        zeros, ones = _bit_counts(counts[some])
        chances = [(bit + 0.5) / (zeros + ones + 1) for bit in (zeros, ones)]
        for stop, estimate in zip(stops, estimates, strict=True):
            node = some % len(stop)
            chances = [stop[node] * own[node] + (1 - stop[node]) * deeper for own, deeper in zip(estimate, chances, strict=True)]
        zero, one = map(np.log10, chances)
        path = np.zeros((len(some), 512))
        for level in (1, 2, 4, 8, 16, 32, 64, 128):
            node = slice(level, 2 * level)
            path[:, 2 * level : 4 * level : 2] = path[:, node] + zero[:, node]
            path[:, 2 * level + 1 : 4 * level : 2] = path[:, node] + one[:, node]
        out[i : i + 1024] = path[:, 256:]
    return out, row


class CommonWords:
    """The most frequent words: sorted keys, and the rank and count of each. The end token is
    always among them. ``by_rank`` ends with a 0, which rank -1 finds."""

    def __init__(self, vocabulary: DataFrame, tokens: int, once: int):
        found = vocabulary.orderBy(F.col("key") != _END_KEY, F.desc("n"), "key").limit(COMMON_WORDS).toPandas()
        self.by_rank = np.r_[found["n"].to_numpy(np.float64), 0.0]
        self.ranks = np.argsort(found["key"].to_numpy())
        self.keys = found["key"].to_numpy()[self.ranks]
        # Words seen once tell how often a word comes that is not known.
        self.novel = (once + 1) / (tokens + 2) if tokens else 1.0
        self.share = (1 - self.novel) / max(tokens, 1)

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks from 0, or -1 for other words."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.ranks[at], -1)


def _tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the words of all texts, each text closed by the end token; one stands before all."""
    return np.r_[_END_KEY, np.insert(word_hashes(data, starts, ends).view(np.int64), first[1:], _END_KEY)]


def _hot_pairs(training: DataFrame, shared: Broadcast) -> np.ndarray:
    """How often each of the HOT_WORDS most frequent words follows each other one."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(HOT_WORDS**2, np.int64)
        for chunk in text_chunks(batches):
            data, offsets = utf8(chunk.column("text"))
            data = lower_ascii(data)
            rank = shared.value.rank(_tokens(data, *words(data, offsets)))
            hot = (rank >= 0) & (rank < HOT_WORDS)
            both = hot[:-1] & hot[1:]
            pairs += np.bincount(rank[:-1][both] * HOT_WORDS + rank[1:][both], minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    found = training.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(HOT_WORDS**2)
    pairs[found["pair"]] = found["n"]
    return pairs


def _log10_sum(counted: np.ndarray, log_chance: np.ndarray) -> np.ndarray:
    """log10(counted + 10**log_chance), also where the chance is too small for a number."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(counted), log_chance * np.log(10)) / np.log(10)


def _after_word(pair: np.ndarray, word: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Log10 chance of a word after another: from how often the pair and the first word were
    seen, and the second word's log10 chance without context."""
    return _log10_sum(pair, np.log10(word + 0.5) + alone) - np.log10(2 * word + 0.5)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of packed arrays, and the row of each."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), kind), np.repeat(np.arange(len(packed)), np.array([len(p) for p in packed], np.int64) // np.dtype(kind).itemsize)


#: Places of words, or results for a chunk of texts; ``info`` has the columns of the chunk's texts.
#: For pairs whose second word is common, ``owner`` has twice the text's number in the chunk, plus
#: one for training texts, and ``data`` the second word's chance; sums per text return. For
#: other words, ``owner`` has twice the word's number among those of the chunk, plus the same
#: one, and ``data`` names the word before; how often the word and the pair were seen returns.
_PLACES = "chunk long, bucket long, kind int, keys binary, owner binary, data binary, info binary"
_SUMS = "chunk long, kind int, owner binary, data binary, info binary"
_TEXTS = "doc_id long, n_tokens long, n_known long, weight double, score double, n_bytes long"

#: Kinds of places: two common words, a common word after another one, and any other word.
_BOTH_COMMON, _SECOND_COMMON, _OTHER = range(3)


def _count_places(shared: Broadcast):
    """For all places of a bucket: the sums of log chances per text, and the counts of words
    that are not common and of the pairs that they end."""

    def results(rows: pa.Table, row: np.ndarray, begins: np.ndarray, kind: int, owner: np.ndarray, data: np.ndarray) -> pa.Table:
        """One row for each given one, with its part of the results, whose places begin at ``begins``."""
        cuts = np.searchsorted(row[begins], np.arange(1, len(rows)))
        columns = [pa.array([part.tobytes() for part in np.split(x, cuts)], pa.binary()) for x in (owner, data)]
        kinds = pa.array(np.full(len(rows), kind, np.int32))
        return pa.table([rows["chunk"], kinds, *columns, pa.nulls(len(rows), pa.binary())], [c.split()[0] for c in _SUMS.split(", ")])

    def count(places: pa.Table) -> pa.Table:
        out = [places.filter(pc.is_valid(places["info"])).select([c.split()[0] for c in _SUMS.split(", ")])]
        rows = places.filter(pc.equal(places["kind"], _OTHER))
        known, times = np.empty(0, np.uint64), np.empty(0)
        if len(rows):
            keys, row = _joined(rows["keys"], np.uint64)
            owner, before = (_joined(rows[c], np.uint32)[0] for c in ("owner", "data"))
            learnt = (owner & 1).astype(np.float64)
            word, distinct = pd.factorize(keys)
            pair = pd.factorize((word.astype(np.uint64) << np.uint64(32)) + before)[0]
            counts = np.bincount(word, learnt)
            seen = np.stack([counts[word], np.bincount(pair, learnt)[pair]], axis=1)
            out.append(results(rows, row, np.arange(len(row)), _OTHER, owner >> 1, seen.astype(np.uint32)))
            known, first = np.unique(distinct >> np.uint64(RANK_BITS), return_index=True)
            times = counts[first]
        for kind in (_BOTH_COMMON, _SECOND_COMMON):
            rows = places.filter(pc.equal(places["kind"], kind))
            if not len(rows):
                continue
            keys, row = _joined(rows["keys"], np.uint64)
            owner, alone = _joined(rows["owner"], np.uint16)[0], _joined(rows["data"], np.float16)[0].astype(np.float64) * CHANCE_UNIT
            pair = pd.factorize(keys)[0]
            seen = np.bincount(pair, (owner & 1).astype(np.float64))[pair]
            first = keys >> np.uint64(RANK_BITS)
            # A word that is not common has all its own places in this bucket too.
            word = shared.value.by_rank[first.astype(np.int64)] if kind == _BOTH_COMMON else times[np.searchsorted(known, first)]
            # Places of a row are in the order of its texts.
            begins = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (owner[1:] != owner[:-1])])
            sums = np.add.reduceat(_after_word(seen, word, alone), begins)
            out.append(results(rows, row, begins, kind, owner[begins] >> 1, sums.astype(np.float32)))
        return pa.concat_tables(out)

    return count


def _add_up(shared: Broadcast):
    """The texts of one chunk with their whole counts and scores."""

    def add(sums: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(sums.filter(pc.is_valid(sums["info"]))["info"][0].as_buffer()).read_all().combine_chunks()
        parts = sums.filter(pc.less(sums["kind"], _OTHER))
        score = texts["score"].to_numpy().astype(np.float64) + np.bincount(_joined(parts["owner"], np.uint16)[0], _joined(parts["data"], np.float32)[0], len(texts))

        # Of the words that are not common, in text order: if the word before is none either, it
        # is the one before in this order.
        others = texts["others"].combine_chunks()
        text = np.repeat(np.arange(len(texts)), others.value_lengths().to_numpy(False))
        spelt, before = (others.flatten().field(c).to_numpy(False) for c in ("spelt", "before"))
        parts = sums.filter(pc.equal(sums["kind"], _OTHER))
        seen = np.zeros((len(text) + 1, 2))
        seen[_joined(parts["owner"], np.uint32)[0].astype(np.int64) + 1] = _joined(parts["data"], np.uint32)[0].reshape(-1, 2)
        times, pair = seen[1:].T
        word = np.where(before >= 0, shared.value.by_rank[before], seen[:-1, 0])
        score += np.bincount(text, _after_word(pair, word, _log10_sum(shared.value.share * times, spelt.astype(np.float64))), len(texts))
        known = texts["n_known"].to_numpy() + np.bincount(text[times > 0], minlength=len(texts))
        weight = texts["weight"].to_numpy() + np.bincount(text, np.log10(times + 1), len(texts))
        return pa.table([texts["doc_id"], texts["n_tokens"], known, weight, score, texts["n_bytes"]], [c.split()[0] for c in _TEXTS.split(", ")])

    return add


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of all whole texts under a model learnt from those rows where ``learn`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability with add-one token frequencies), score
    (log10 probability under the context tree) and bits_per_byte. A null text is empty: one
    end token. Without training texts every estimate is its starting value. Repeated rows
    and null ids each keep their row; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    training = docs.where("learn")
    path = fresh_dir(spark, "corpus-counts")
    corpus_counts(training).write.partitionBy("kind").parquet(path)
    counts = spark.read.schema(_COUNTS).parquet(path)
    vocabulary = counts.where("kind = 'word'").select("key", "n")
    tokens, distinct, once = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()

    seen = counts.where("kind = 'byte'").select("key", "n").toPandas()
    by_context = np.zeros(CONTEXTS * 256, np.float32)
    by_context[seen["key"]] = seen["n"]
    model = spark.sparkContext.broadcast(weigh_contexts(by_context.reshape(-1, 256)))
    del by_context, seen
    frequent = spark.sparkContext.broadcast(CommonWords(vocabulary, tokens, once))
    hot_pairs = spark.sparkContext.broadcast(_hot_pairs(training, frequent))
    buckets = 16 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        chances, context_row = model.value
        row = TaskContext.get().partitionId() << 40
        for chunk in text_chunks(batches):
            data, offsets = utf8(chunk.column("text"))
            data = lower_ascii(data)
            starts, ends, first = words(data, offsets)
            stream, bounds, begins = _stream(data, starts, ends, first)
            context, byte = _contexts(stream)
            logs = np.r_[0.0, np.cumsum(chances[context_row[context], byte], dtype=np.float64)]
            stops = begins + 1 + np.insert(ends - starts, first[1:], 0)
            hashes = _tokens(data, starts, ends, first)
            rank = known.rank(hashes)
            times = known.by_rank[rank]
            spelt = np.log10(known.novel) + logs[stops - DEPTH] - logs[begins - DEPTH]
            alone = _log10_sum(known.share * times[1:], spelt)

            first = first + np.arange(len(first))
            text = np.repeat(np.arange(len(chunk)), np.diff(first))
            before, after = rank[:-1], rank[1:]
            hot = (before >= 0) & (before < HOT_WORDS) & (after >= 0) & (after < HOT_WORDS)
            pair = hot_pairs.value[before[hot] * HOT_WORDS + after[hot]]
            score = np.bincount(text[hot], _after_word(pair, times[:-1][hot], alone[hot]), len(chunk))
            hit = after >= 0
            other = np.flatnonzero(~hit)
            others = pa.StructArray.from_arrays([pa.array(spelt[other].astype(np.float32)), pa.array(before[other].astype(np.int32))], ["spelt", "before"])
            info = pa.RecordBatch.from_arrays(
                [
                    chunk.column("doc_id").cast(pa.int64()), pa.array(np.diff(first)), pa.array(np.bincount(text[hit], minlength=len(chunk))),
                    pa.array(np.bincount(text, np.log10(times[1:] + 1), len(chunk))), pa.array(score), pa.array(bounds[1:] - bounds[:-1] - DEPTH + 1),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(other, first), pa.int32()), others),
                ],
                ["doc_id", "n_tokens", "n_known", "weight", "score", "n_bytes", "others"],
            )
            rows: list[tuple] = [(row, row % buckets, None, None, None, None, _packed(info))]
            learnt = chunk.column("learn").to_numpy(False)[text]
            spread = mix(hashes.view(np.uint64))
            bits = np.uint64(RANK_BITS)

            def deal(kind: int, by: np.ndarray, *columns: np.ndarray) -> None:
                """Add rows of places, with those of equal ``by`` in one bucket."""
                bucket = (mix(by) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                present, cuts = np.unique(bucket[order], return_index=True)
                parts = [np.split(x[order], cuts[1:]) for x in columns]
                rows.extend((row, int(b), kind, *(x.tobytes() for x in found), None) for b, *found in zip(present, *parts))

            deal(_OTHER, spread[other + 1] >> bits, spread[other + 1], (2 * np.arange(len(other)) + learnt[other]).astype(np.uint32), (spread[other] >> np.uint64(32)).astype(np.uint32))
            for kind, at in ((_BOTH_COMMON, np.flatnonzero(hit & ~hot & (before >= 0))), (_SECOND_COMMON, np.flatnonzero(hit & (before < 0)))):
                one = before[at].astype(np.uint64) if kind == _BOTH_COMMON else spread[at] >> bits
                keys = (one << bits) + after[at].astype(np.uint64)
                deal(kind, keys if kind == _BOTH_COMMON else one, keys, (2 * text[at] + learnt[at]).astype(np.uint16), (alone[at] / CHANCE_UNIT).astype(np.float16))
            kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], [c.split()[0] for c in _PLACES.split(", ")])
            row += len(chunk)

    sums = docs.mapInArrow(places, _PLACES).groupBy("bucket").applyInArrow(_count_places(frequent), _SUMS)
    return sums.groupBy("chunk").applyInArrow(_add_up(frequent), _TEXTS).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("weight") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        "score",
        (-F.col("score") / F.col("n_bytes") * float(np.log2(10))).alias("bits_per_byte"),
    )
