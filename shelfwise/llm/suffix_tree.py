"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of up to three symbols. A context is kept if it
occurs often enough and if the symbols that follow it diverge from those that follow
its shorter suffix. Each token is scored in the state of the longest kept suffix of
what precedes it, whose distribution is smoothed by that of the next shorter one.

Words that occur often enough are symbols of their own. All others are grouped by
their ending; such a word has the probability of its group, times its own share of
the group. What is often enough is a fixed number, so the tree grows with the corpus.
No task holds the whole tree: each chunk of texts asks for the counts of its own
sequences, level by level, and for its own contexts that are states.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import WORD, ascii_lower, attach, discard, map_batches, read_table, stored, text_or_empty, type_of

MIN_COUNT = 50  # occurrences from which a word is a symbol and a context is tried
DEPTH = 3
GROUPS = 256
SMOOTHING = 20.0  # weight of the shorter context, in tokens
CHUNK = 4 << 20  # characters of text that are counted together
PART = 1 << 21  # tokens of the corpus for each part in which sequences are counted
END = 0  # hash that stands for the end of a text
STEP = np.uint64(0x9E3779B97F4A7C15)
UNIT = 1e6  # gains are rounded to millionths, so that their sums are exact in any order


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed, with the sign as lowest bit and bytes of equal weight together."""
    x = numbers.astype(np.int64)
    x = (x << 1) ^ (x >> 63)
    return len(x).to_bytes(8, "little") + pa.compress(x.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data) -> np.ndarray:
    """The numbers that packed() was given."""
    data = pa.py_buffer(data)
    n = int.from_bytes(data.slice(0, 8), "little")
    planes = np.frombuffer(pa.decompress(data.slice(8), 8 * n, "zstd"), np.uint8).reshape(8, n)
    x = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return (x >> np.uint64(1)).view(np.int64) ^ -(x & np.uint64(1)).view(np.int64)


def group_of(word: str) -> int:
    """Group of a rare word: by its last two letters and by whether a sign follows them."""
    letters = word.rstrip(".,;:!?")
    return crc32(letters[-2:].encode()) % (GROUPS // 2) + GROUPS // 2 * (letters != word)


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Texts (id, text, held_out) in chunks, each with its own list of words and the texts as numbers in it.

    counts are those of the texts that are not held out.
    """
    def start():
        made = 0

        def encode(batch_ids, texts, held_out):
            nonlocal made
            rows: list[list] = [[] for _ in range(8)]
            at, texts = 0, [t.as_py() for t in texts]
            while at < len(texts):
                index, words, lengths, tokens, size, first = {}, [], [], [], 0, at
                while at < len(texts) and (at == first or size + len(texts[at]) <= CHUNK):
                    found = WORD.findall(ascii_lower(texts[at]))
                    tokens.append(np.fromiter((index.setdefault(w, len(index) + 1) for w in found), np.int32, len(found)))
                    lengths.append(len(found) + 1)
                    size += len(texts[at])
                    at += 1
                words = list(index)
                flat = np.concatenate([x for t in tokens for x in (t, np.zeros(1, np.int32))])
                held = held_out.slice(first, at - first).to_pylist()
                learnt = flat[~np.repeat(np.array(held, bool), lengths)]
                codes = np.fromiter((xxhash.xxh64_intdigest(w) | 1 for w in words), np.uint64, len(words)).view(np.int64)
                for column, value in zip(rows, (
                        (TaskContext.get().partitionId() << 33) + made, batch_ids.slice(first, at - first).to_pylist(), held, lengths,
                        packed(flat), np.append(END, codes), np.array([0, *map(group_of, words)]),
                        np.bincount(learnt, minlength=len(words) + 1)), strict=True):
                    column.append(value)
                made += 1
            return rows
        return encode

    return map_batches(docs, start, f"chunk long, ids array<{type_of(docs, 'id')}>, held_out array<boolean>, lengths array<int>, "
                                    "tokens binary, words array<long>, groups array<int>, counts array<long>")


class Corpus:
    """What all tasks know of the training texts: numbers of tokens and words, and the mass of each group of rare words."""

    def __init__(self, words: DataFrame):
        own = (F.col("n") >= MIN_COUNT) | (F.col("word") == END)
        self.mass = np.zeros((GROUPS, 2))  # tokens and different words
        self.n = self.n_words = self.n_symbols = 0
        for r in words.groupBy(F.when(~own, F.col("group")).alias("group")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
            self.n += r.n
            self.n_words += r.v
            if r.group is None:
                self.n_symbols = r.v
            else:
                self.mass[r.group] = r.n, r.v
        self.n_symbols += GROUPS


class Tokens:
    """A chunk's tokens: arrays with one place for each, in text order."""

    def __init__(self, corpus: Corpus, lengths, tokens, words, groups, counts, seen):
        lengths, words, groups = (np.asarray(x.values) for x in (lengths, words, groups))
        flat, count = unpacked(tokens.as_buffer()), unpacked(counts.as_buffer())
        own = (count >= MIN_COUNT) | (words == END)
        self.starts = np.cumsum(lengths) - lengths
        self.place = np.arange(len(flat)) - np.repeat(self.starts, lengths)
        self.count = count[flat]
        self.symbol = np.where(own, words, 2 * groups + 2).view(np.uint64)[flat]  # hashes of words are odd
        mass = corpus.mass[groups]
        times = np.where(own, count, mass[:, 0])
        self.seen = [times.astype(np.int64)[flat], *(unpacked(x.as_buffer()) for x in seen)]
        self.base = ((times + 0.5) / (corpus.n + 0.5 * corpus.n_symbols))[flat]
        self.share = np.where(own, 1, (count + 0.5) / (mass[:, 0] + 0.5 * (mass[:, 1] + 1)))[flat]

    def tried(self, length: int) -> np.ndarray:
        """Positions that follow a context of this length that occurs often enough."""
        at = np.flatnonzero(np.abs(self.seen[length - 1][:-1]) >= MIN_COUNT) + 1
        return at[self.place[at] >= length]

    def code(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hash of the last symbols up to each position."""
        code = self.symbol[at - length + 1]
        for k in range(length - 2, -1, -1):
            code = code * STEP + self.symbol[at - k]
        return code

    def levels(self):
        """For each length: positions after a tried context, and there the context's count, the
        probability by the next shorter context and that by this one."""
        p = self.base.copy()
        for length in range(1, DEPTH + 1):
            at = self.tried(length)
            n, above = np.abs(self.seen[length - 1][at - 1]), p[at]
            p[at] = (np.abs(self.seen[length][at]) + SMOOTHING * above) / (n + SMOOTHING)
            yield length, at, n, above, p[at]


ONE = 1  # bytes that a function gets at once: a single chunk, whatever its size
VIEW = ["lengths", "tokens", "words", "groups", "counts", "seen"]


def _count_longer(chunks: DataFrame, corpus: Corpus, length: int) -> DataFrame:
    """chunks with the count of each context and its next symbol at every position, for contexts of one length.

    Each chunk sends its different sequences, cut into parts by their hash, and gets
    their counts over all training texts back. Of all places where a sequence
    stands, one has its count negative, so that it can be summed up once.
    """
    parts = max(8, corpus.n // PART)
    bounds = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def ask():
        def asked(chunk, held_out, *view):
            rows: list[list] = [[] for _ in range(4)]
            for c, held, *own in zip(chunk.to_pylist(), held_out, *view, strict=True):
                t = Tokens(corpus, *own)
                at = t.tried(length)
                code, back = np.unique(t.code(at, length + 1), return_inverse=True)
                learnt = np.repeat(~np.array(held.as_py(), bool), np.asarray(own[0].values))[at]
                n = np.bincount(back, learnt, len(code))
                cuts = [0, *np.searchsorted(code, bounds).tolist(), len(code)]
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        for column, value in zip(rows, (c, part, packed(np.diff(code[a:b], prepend=np.uint64(0))), packed(n[a:b])), strict=True):
                            column.append(value)
            return rows
        return asked

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        codes = [np.cumsum(unpacked(x.as_buffer()).view(np.uint64)) for x in rows["codes"]]
        _, first, back = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
        n = np.bincount(back, np.concatenate([unpacked(x.as_buffer()) for x in rows["n"]])).astype(np.int64)[back]
        n[first] *= -1
        found = np.split(n, np.cumsum([len(x) for x in codes])[:-1])
        return pa.table([rows["chunk"], rows["part"], pa.array([packed(x) for x in found], pa.binary())], ["chunk", "part", "n"])

    asked = map_batches(chunks.select("chunk", "held_out", *VIEW), ask, "chunk long, part int, codes binary, n binary", ONE)
    # Stored, so that the sequences leave the disk before the chunks move.
    answers = stored(asked.groupBy("part").applyInArrow(add_up, "chunk long, part int, n binary")
                     .groupBy("chunk").agg(F.collect_list(F.struct("part", "n")).alias("answers")))

    def fill():
        def filled(chunk, ids, held_out, *view_and_answers):
            *view, answers = view_and_answers
            seen = []
            for *own, answer in zip(*view, answers, strict=True):
                t = Tokens(corpus, *own)
                at, n = t.tried(length), np.zeros(len(t.place), np.int64)
                if len(at):
                    got = np.concatenate([unpacked(x["n"]) for x in sorted(answer.as_py(), key=lambda x: x["part"])])
                    _, first, back = np.unique(t.code(at, length + 1), return_index=True, return_inverse=True)
                    n[at] = np.abs(got)[back]
                    n[at[first]] = got
                seen.append([*own[-1].as_py(), packed(n)])
            return [chunk, ids, held_out, *view[:-1], seen]
        return filled

    longer = stored(map_batches(attach(chunks, answers, "chunk"), fill, chunks.schema.simpleString()[len("struct<"):-1], ONE))
    discard(answers)
    return longer


def _states(chunks: DataFrame, corpus: Corpus) -> DataFrame:
    """Rows (chunk, states): the hashes of each chunk's contexts whose followers diverge from those of the shorter suffix."""
    def start():
        def contexts(chunk, *view):
            rows: list[list] = [[np.zeros(0, np.int64)] for _ in range(4)]
            for c, *own in zip(chunk.to_pylist(), *view, strict=True):
                t = Tokens(corpus, *own)
                for length, at, n, above, _ in t.levels():
                    code, back = np.unique(t.code(at - 1, length), return_inverse=True)
                    times = -t.seen[length][at]
                    once = times > 0
                    times, back = times[once], back[once]
                    gain = np.rint(UNIT * times * np.log(times / n[once] / above[once]))
                    for column, value in zip(rows, (np.full(len(code), c), code.view(np.int64), np.bincount(back, gain, len(code)).astype(np.int64),
                                                    np.bincount(back, minlength=len(code))), strict=True):
                        column.append(value)
            return [np.concatenate(x) for x in rows]
        return contexts

    own = stored(map_batches(chunks.select("chunk", *VIEW), start, "chunk long, context long, gain long, followers long", ONE))
    # As many nats as free parameters: what a random sample of the suffix's distribution rarely reaches.
    kept = own.groupBy("context").agg(F.sum("gain").alias("gain"), F.sum("followers").alias("followers")) \
        .filter(F.col("gain") > UNIT * F.col("followers")).select("context")
    return own.select("chunk", "context").join(kept, "context").groupBy("chunk").agg(F.collect_list("context").alias("states"))


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, held_out, n_tokens, n_known, train_tokens, base_score, score), one for each row of docs.

    held_out is a condition on docs; the tree learns from the other rows and
    scores all. Scores are log10 probabilities of the whole text with its end:
    score by the tree, base_score by word counts alone. n_known counts tokens that
    occur in the training texts. A null text counts as empty: its end is its only
    token. Rows with a null or repeated id are learnt from and scored like others.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = stored(chunk_texts(texts))
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "groups", "counts")).alias("at", "e")) \
        .select("chunk", "at", F.col("e.words").alias("word"), F.col("e.groups").alias("group"), F.col("e.counts").alias("n"))
    words = stored(entries.groupBy("word").agg(F.sum("n").alias("n"), F.first("group").alias("group")).filter("n > 0"))
    corpus = Corpus(words)

    # Each chunk gets the counts of its own words back.
    counts = entries.select("chunk", "at", "word").join(words.select("word", "n"), "word") \
        .groupBy("chunk").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))

    def known():
        def add(chunk, ids, held_out, lengths, tokens, words, groups, at, n_of):
            found = []
            for word, i, n in zip(words, at, n_of, strict=True):
                count = np.zeros(len(word.values), np.int64)
                if i.as_py():
                    count[np.asarray(i.values)] = np.asarray(n.values)
                found.append(packed(count))
            return [chunk, ids, held_out, lengths, tokens, words, groups, found, [[]] * len(found)]
        return add

    plain = ["chunk", "ids", "held_out", "lengths", "tokens", "words", "groups"]
    grown = stored(map_batches(chunks.join(counts, "chunk", "left").select(*plain, "at", "n"), known, ", ".join(
        f"{c} {type_of(chunks, c)}" for c in plain) + ", counts binary, seen array<binary>"))
    discard(chunks, words)
    for length in range(1, DEPTH + 1):
        shorter, grown = grown, _count_longer(grown, corpus, length)
        discard(shorter)

    def start():
        def score(ids, held_out, *view_and_states):
            *view, states = view_and_states
            out: list[list] = [[] for _ in range(7)]
            for i, held, *own, kept in zip(ids, held_out, *view, states, strict=True):
                t = Tokens(corpus, *own)
                kept = np.asarray(kept.values if kept.as_py() else [], np.int64).view(np.uint64)
                best = t.base.copy()
                for length, at, _, _, p in t.levels():
                    use = np.isin(t.code(at - 1, length), kept)
                    best[at[use]] = p[use]
                sums = lambda x: np.add.reduceat(x, t.starts)
                out[0] += i.as_py()
                out[1] += held.as_py()
                for column, values in zip(out[2:], (
                        np.asarray(own[0].values), sums((t.count > 0).astype(int)), np.full(len(t.starts), corpus.n),
                        sums(np.log10((t.count + 0.5) / (corpus.n + 0.5 * (corpus.n_words + 1)))),
                        sums(np.log10(t.share * best))), strict=True):
                    column += values.tolist()
            return out
        return score

    return map_batches(grown.join(_states(grown, corpus), "chunk", "left").select("ids", "held_out", *VIEW, "states"), start,
                       f"`{id_col}` {type_of(docs, id_col)}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double", ONE)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a tree learnt from four fifths of them; the last fifth, by a hash of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_table(spark, folder, "documents"), held_out)
