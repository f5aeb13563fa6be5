"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times that of the
word within its class. The most frequent words are classes of their own; all others are classed
by their ending. The class softmax sums weights of features: the word before, the words two and
three back (skips), and the pair of classes before. Within a class, a word's only feature is
itself, for which counting gives the maximum-entropy solution at once.

Every word of the training texts has weights of its own as a context, so the model grows with
them. Those of the most frequent words are in every task. Those of all others form a table, split
by a hash of the word, that is joined to blocks of texts; it holds weights only for the classes
that followed a word, rounded to 1/64.

Training deals the documents to tasks. Each task updates its own copy of the weights by gradient
steps, and the copies are averaged feature by feature, weighted by how often each task met the
feature. Every training document is used once, spread over a few such rounds. Frequent words start
a round from the last average; the others start at zero in each task and are averaged over all rounds.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored

END = b""  # closes each document; no word is empty
BLOCK = 32_768  # tokens in one numpy batch
BACK = 3  # words before a word that are features
ROWS = "keys binary, n binary, sizes binary, places binary, weights binary"  # see ``WordRows``


@dataclass(frozen=True)
class Shape:
    """Sizes of what every task holds; the table of the other words grows with the data."""

    own_classes: int = 32
    ending_classes: int = 16
    frequent: int = 1 << 13  # words with their count and weights at hand in every task; others are joined
    others: int = 250_000  # distinct other words after which a block of texts ends
    rounds: int = 2
    rate: float = 0.3

    def __post_init__(self):
        if BACK * self.classes > 256:
            raise ValueError("a place in a word's weights must fit one byte")

    @property
    def classes(self) -> int:
        return self.own_classes + self.ending_classes


def ending_class(word: Column, shape: Shape) -> Column:
    return F.lit(shape.own_classes) + F.crc32(F.substring(word, -2, 2)) % shape.ending_classes


class Vocabulary(dict):
    """Maps words to codes: frequent words by rank, then the start of a text, then others as they are met."""

    def __init__(self, words: Sequence[bytes], counts: np.ndarray, shape: Shape):
        super().__init__()
        self.words, self.counts, self.shape = words, counts, shape
        self.start = len(words)
        kinds = [self.ending(w) for w in words]
        kinds[: shape.own_classes] = range(min(len(words), shape.own_classes))
        self.kinds = np.array([*kinds, 0], np.int64)
        self.forget()

    def ending(self, word: bytes) -> int:
        return self.shape.own_classes + zlib.crc32(word[-2:]) % self.shape.ending_classes

    def forget(self) -> None:
        self.clear()
        self.update(zip(self.words, range(self.start)))
        self.others, self.other_kinds = [], array("q")

    def __missing__(self, word: bytes) -> int:
        self.others.append(word)
        code = self[word] = self.start + len(self.others)
        return code

    def __reduce__(self):
        return Vocabulary, (self.words, self.counts, self.shape)

    def classes_of_others(self) -> np.ndarray:
        own, endings = self.shape.own_classes, self.shape.ending_classes
        self.other_kinds.extend([own + zlib.crc32(word[-2:]) % endings for word in self.others[len(self.other_kinds) :]])
        return np.array(self.other_kinds, np.int64)

    def classes(self) -> np.ndarray:
        return np.concatenate([self.kinds, self.classes_of_others()])

    def hashes(self) -> np.ndarray:
        """64-bit hashes of the other words."""
        return np.frombuffer(b"".join([blake2b(w, digest_size=8).digest() for w in self.others]), np.uint64)

    def sequence(self, texts: Iterable[list[bytes]]) -> np.ndarray:
        """Codes of all texts, each after three starts and before its end."""
        codes = []
        for words in texts:
            own = np.full(len(words) + BACK + 1, self.start, np.int32)
            own[BACK:-1] = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
            own[-1] = self[END]
            codes.append(own)
        return np.concatenate(codes)


def squeezed(values: np.ndarray) -> bytes:
    """Compressed without loss; first bytes of all values stand together, then second bytes, and so on."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unsqueezed(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all rows of ``column``, one after another."""
    width, found = np.dtype(kind).itemsize, [np.empty(0, kind)]
    for data in column.to_pylist():
        raw = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
        found.append(np.ascontiguousarray(raw.reshape(width, -1).T).view(kind).ravel())
    return np.concatenate(found)


@dataclass
class WordRows:
    """Counts and weights of words: word ``i`` has ``sizes[i]`` of the ``places`` and ``weights``."""

    keys: np.ndarray
    n: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    TYPES = {"keys": np.uint64, "n": np.int64, "sizes": np.uint16, "places": np.uint8, "weights": np.int16}
    STEP = 1 / 64  # stored weights are whole multiples of it

    @classmethod
    def read(cls, table: pa.Table) -> WordRows:
        rows = cls(*(unsqueezed(table[name], kind) for name, kind in cls.TYPES.items()))
        rows.weights = rows.weights * np.float32(cls.STEP)
        return rows

    def packed(self) -> dict[str, bytes]:
        values = vars(self) | {"weights": np.rint(self.weights / self.STEP)}
        return {name: squeezed(values[name].astype(kind)) for name, kind in self.TYPES.items()}

    @classmethod
    def dense(cls, keys: np.ndarray, n: np.ndarray, weights: np.ndarray) -> WordRows:
        at, places = np.nonzero(weights)
        return cls(keys, n, np.bincount(at, minlength=len(keys)), places, weights[at, places])

    def merged(self, width: int) -> WordRows:
        """One row per word: counts are summed, weights averaged by them."""
        keys, word = np.unique(self.keys, return_inverse=True)
        n = np.bincount(word, self.n, len(keys)).astype(np.int64)
        at = np.repeat(word, self.sizes) * width + self.places
        total = np.bincount(at, np.repeat(self.n, self.sizes) * self.weights.astype(np.float64), len(keys) * width)
        return self.dense(keys, n, total.reshape(-1, width) / np.maximum(n, 1)[:, None])

    def take(self, rows: np.ndarray) -> WordRows:
        """Some of the rows, without their keys."""
        sizes = self.sizes[rows].astype(np.int64)
        first = (np.cumsum(self.sizes, dtype=np.int64) - self.sizes)[rows]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return WordRows(self.keys[:0], self.n[rows], sizes, self.places[at], self.weights[at])


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part of the table with the places of its ``keys``."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for i, (first, end) in enumerate(zip(np.r_[0, ends], ends)):
        if end > first:
            yield i, order[first:end]


def highest(z: np.ndarray) -> np.ndarray:
    """The maximum of each row, from halves of the columns: far faster than a reduction of short rows."""
    while (width := z.shape[1]) > 1:
        z = np.maximum(z[:, : (width + 1) // 2], z[:, width // 2 :])
    return z


def run_sums(values: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the rows ``values[order]`` over runs, most of which are short: all first rows, plus all second rows, and so on."""
    total, open_runs, k = values.take(order[starts], axis=0), np.flatnonzero(sizes > 1), 1
    while len(open_runs) > 16:
        total[open_runs] += values.take(order[starts[open_runs] + k], axis=0)
        k += 1
        open_runs = open_runs[sizes[open_runs] > k]
    for run in open_runs:
        total[run] += values.take(order[starts[run] + k : starts[run] + sizes[run]], axis=0).sum(axis=0)
    return total


class ClassModel:
    """Weights of the class softmax: rows for the class pairs, the bias, and three for each word code."""

    def __init__(self, shape: Shape, frequent: int, weights: np.ndarray | None = None, others: int = 0):
        self.shape, self.bias = shape, shape.classes**2
        self.fixed = self.bias + 1 + BACK * (frequent + 1)
        self.weights = np.zeros((self.fixed + BACK * others, shape.classes), np.float32)
        if weights is not None:
            self.weights[: self.fixed] = weights

    def features(self, codes: np.ndarray, places: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        back = [codes[places - n].astype(np.int64) for n in range(1, BACK + 1)]
        words = [self.bias + 1 + BACK * b + n for n, b in enumerate(back)]
        return [*words, classes[back[0]] * self.shape.classes + classes[back[1]]]

    def sums(self, features: list[np.ndarray]) -> np.ndarray:
        """Summed weights per place and class, less the highest of each place."""
        z = self.weights.take(features[0], axis=0)
        for f in features[1:]:
            z += self.weights.take(f, axis=0)
        z += self.weights[self.bias]
        z -= highest(z)
        return z

    def log_shares(self, features: list[np.ndarray]) -> np.ndarray:
        z = self.sums(features)
        z -= np.log(np.exp(z).sum(axis=1, keepdims=True))
        return z

    def shares(self, features: list[np.ndarray]) -> np.ndarray:
        z = self.sums(features)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z


class Trainer(ClassModel):
    def __init__(self, shape: Shape, frequent: int, weights: np.ndarray | None):
        super().__init__(shape, frequent, weights)
        self.squares = np.full(self.fixed, 1e-6, np.float32)
        self.met = np.zeros(self.fixed, np.float32)
        self.seen = np.ones((self.fixed, shape.classes), bool)  # other words only learn about classes that followed them

    def make_room(self, others: int) -> None:
        more = self.fixed + BACK * others - len(self.weights)
        if more > 0:
            more = max(more, len(self.weights) // 2)
            self.weights = np.concatenate([self.weights, np.zeros((more, self.shape.classes), np.float32)])
            self.seen = np.concatenate([self.seen, np.zeros((more, self.shape.classes), bool)])
            self.squares = np.concatenate([self.squares, np.full(more, 1e-6, np.float32)])
            self.met = np.concatenate([self.met, np.zeros(more, np.float32)])

    def take_others(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and weights of the other words, which start again at zero."""
        rows = slice(self.fixed, self.fixed + BACK * len(keys))
        n, weights = self.met[rows][::BACK].astype(np.int64), self.weights[rows].reshape(len(keys), BACK * self.shape.classes)
        self.weights, self.seen = self.weights[: self.fixed].copy(), self.seen[: self.fixed].copy()
        self.squares, self.met = self.squares[: self.fixed].copy(), self.met[: self.fixed].copy()
        return n, weights

    def update(self, codes: np.ndarray, places: np.ndarray, classes: np.ndarray) -> None:
        """One gradient step per batch; the step of a row shrinks with its past gradients."""
        for first in range(0, len(places), 8_192):
            part = places[first : first + 8_192]
            features, target = self.features(codes, part, classes), classes[codes[part]]
            slope = self.shares(features)
            slope[np.arange(len(part)), target] -= 1
            for f in features:
                self.seen[f, target] = True
                order = np.argsort(f)
                ordered = f[order]
                starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
                sizes = np.diff(np.r_[starts, len(f)])
                self._step(ordered[starts], run_sums(slope, order, starts, sizes), sizes)
            self._step(np.array([self.bias]), slope.sum(axis=0, keepdims=True), np.array([len(part)]))

    def _step(self, rows: np.ndarray, gradient: np.ndarray, met: np.ndarray) -> None:
        gradient *= self.seen.take(rows, axis=0)
        squares = self.squares[rows] + np.einsum("ij,ij->i", gradient, gradient)
        self.squares[rows] = squares
        self.met[rows] += met
        gradient *= (self.shape.rate / np.sqrt(squares))[:, None]
        self.weights[rows] = self.weights.take(rows, axis=0) - gradient


def texts_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over whole texts, A-Z in lower case, with one end per text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            words, counts = list(found), list(found.values())
            for i in range(0, len(words), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(words[i : i + 50_000], pa.binary()), pa.array(counts[i : i + 50_000], pa.int64())], ["word", "n"])
            found.clear()

        for batch in batches:
            for text in batch["text"]:
                found.update(text.as_py().lower().split())
                found[END] += 1
                if len(found) > 1_000_000:
                    yield from rows()
        yield from rows()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of consecutive texts, about ``BLOCK`` tokens at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = text.as_py().lower().split()
            ids.append(doc_id)
            texts.append(words)
            size += len(words) + 1
            if size >= BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def train_classes(texts: DataFrame, vocabulary, shape: Shape, parts: int) -> tuple[np.ndarray | None, DataFrame]:
    """Weights of the frequent words, and the table (part, ...) of all others, after ``shape.rounds`` rounds over disjoint parts of ``texts``."""
    spark, weights, height, tables = texts.sparkSession, None, 512, []
    frequent, width = vocabulary.value.start, BACK * shape.classes
    schema = f"block long, team long, met binary, copy binary, {ROWS}"

    def average(key: tuple, table: pa.Table) -> pa.Table:
        row = dict.fromkeys(["met", "copy", *WordRows.TYPES]) | {"block": key[0].as_py(), "team": 0}
        if row["block"] < 0:  # a part of the other words
            row |= WordRows.read(table).merged(width).packed()
        else:
            met = np.stack([np.frombuffer(m, np.float32) for m in table["met"].to_pylist()])
            own = np.stack([np.frombuffer(w, np.float32).reshape(met.shape[1], -1) for w in table["copy"].to_pylist()])
            total = met.sum(axis=0)
            mean = np.einsum("ti,tij->ij", met, own) / np.maximum(total, 1)[:, None]
            row |= {"met": total.tobytes(), "copy": mean.astype(np.float32).tobytes()}
        return pa.Table.from_pylist([row], arrow_schema)

    numbers, binaries = ["block", "team"], ["met", "copy", *WordRows.TYPES]
    arrow_schema = pa.schema([(n, pa.int64()) for n in numbers] + [(n, pa.binary()) for n in binaries])

    for turn in range(shape.rounds):
        before = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, known, task = Trainer(shape, frequent, before.value), vocabulary.value, TaskContext.get().partitionId()
            known.forget()

            def others() -> Iterator[pa.RecordBatch]:
                keys = known.hashes()
                n, learned = trainer.take_others(keys)
                known.forget()
                for part, at in by_part(keys, parts):
                    rows = WordRows.dense(keys[at], n[at], learned[at]).packed()
                    yield pa.RecordBatch.from_pylist([{"block": -1 - part, "team": task // 64, **rows}], arrow_schema)

            for _, words in word_blocks(batches):
                codes = known.sequence(words)
                trainer.make_room(len(known.others))
                trainer.update(codes, np.flatnonzero(codes != known.start), known.classes())
                if len(known.others) >= shape.others:
                    yield from others()
            yield from others()
            if trainer.met[trainer.bias]:
                for block, first in enumerate(range(0, trainer.fixed, height)):
                    end = min(first + height, trainer.fixed)
                    copy = {"met": trainer.met[first:end].tobytes(), "copy": trainer.weights[first:end].tobytes()}
                    yield pa.RecordBatch.from_pylist([{"block": block, "team": task // 64, **copy}], arrow_schema)

        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(shape.rounds)) == turn)
        # First within teams of 64 tasks, then between teams, so that no task reads all copies of a block.
        teams = part.mapInArrow(learn, schema).groupBy("block", "team").applyInArrow(average, schema)
        teams = stored(teams, "weights")
        learned = teams.filter("block >= 0").groupBy("block").applyInArrow(average, schema).select("block", "met", "copy").collect()  # of fixed size
        tables.append(teams.filter("block < 0").select((-1 - F.col("block")).alias("part"), *WordRows.TYPES))
        if learned:
            learned.sort(key=lambda r: r["block"])
            new = np.concatenate([np.frombuffer(r["copy"], np.float32) for r in learned]).reshape(-1, shape.classes)
            met = np.concatenate([np.frombuffer(r["met"], np.float32) for r in learned])
            weights = new if weights is None else np.where(met[:, None] > 0, new, weights)
    table = tables[0]
    for more in tables[1:]:
        table = table.unionAll(more)
    return weights, table


def coded_blocks(texts: DataFrame, vocabulary, shape: Shape) -> DataFrame:
    """(block, ids, size, codes, keys, kinds): consecutive texts as codes, and the keys and classes of their other words."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block, ids, codes = vocabulary.value, TaskContext.get().partitionId() << 32, [], []
        known.forget()

        def row() -> pa.RecordBatch:
            flat = np.concatenate(codes)
            columns = [
                pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([flat.nbytes]),
                pa.array([pa.compress(flat.tobytes(), "zstd", asbytes=True)], pa.binary()), pa.array([known.hashes().tobytes()], pa.binary()),
                pa.array([known.classes_of_others().astype(np.uint8).tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "size", "codes", "keys", "kinds"])

        for own, words in word_blocks(batches):
            ids += own
            codes.append(known.sequence(words))
            if len(known.others) >= shape.others or len(codes) >= 128:
                yield row()
                known.forget()
                block, ids, codes = block + 1, [], []
        if ids:
            yield row()

    return texts.mapInArrow(encode, "block long, ids array<long>, size long, codes binary, keys binary, kinds binary")


def rows_of_blocks(blocks: DataFrame, table: DataFrame, shape: Shape, parts: int) -> DataFrame:
    """(block, at, ...): what ``table`` has about the other words of each block; ``at`` are their numbers in it."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys in zip(batch["block"].to_pylist(), batch["keys"].to_pylist()):
                keys = np.frombuffer(keys, np.uint64)
                for part, at in by_part(keys, parts):
                    yield pa.RecordBatch.from_pylist([{"part": part, "block": block, "at": squeezed(at.astype(np.int32)), "keys": keys[at].tobytes()}])

    schema = pa.schema([("block", pa.int64())] + [(n, pa.binary()) for n in ["at", *WordRows.TYPES]])

    def answer(key: tuple, asked: pa.Table, known: pa.Table) -> pa.Table:
        rows, found = WordRows.read(known).merged(BACK * shape.classes), []
        for i in range(len(asked) if len(rows.keys) else 0):
            keys = np.frombuffer(asked["keys"][i].as_py(), np.uint64)
            place = np.minimum(np.searchsorted(rows.keys, keys), len(rows.keys) - 1)
            hit = rows.keys[place] == keys
            at = unsqueezed(asked["at"].slice(i, 1), np.int32)[hit]
            found.append({"block": asked["block"][i].as_py(), "at": squeezed(at), **rows.take(place[hit]).packed()})
        return pa.Table.from_pylist(found, schema)

    asked = blocks.select("block", "keys").mapInArrow(ask, "part long, block long, at binary, keys binary")
    return asked.groupBy("part").cogroup(table.groupBy("part")).applyInArrow(answer, f"block long, at binary, {ROWS}")


def score_texts(
    docs: DataFrame, training: DataFrame, shape: Shape = Shape(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Scores are log10 probabilities of the whole text and its end. ``base_score`` is that of
    smoothed word counts alone: each word counts half an occurrence more, and so does one unknown
    word. The model keeps one unknown word per ending class. Null texts are empty; rows may repeat.
    """
    spark = docs.sparkSession
    learning = texts_of(training, id_column, text_column)
    counts = stored(word_counts(learning), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    top = {bytes(r["word"]): r["n"] for r in counts.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").limit(shape.frequent).collect()}
    top = top or {END: 0}  # the end of a text is always among the frequent words
    known = Vocabulary(list(top), np.array(list(top.values()), np.int64), shape)
    mass = np.full(shape.classes, 0.5)
    for row in counts.groupBy(ending_class(F.col("word"), shape).alias("kind")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[row["kind"]] += row["mass"]
    own = min(known.start, shape.own_classes)
    np.subtract.at(mass, [known.ending(w) for w in known.words[:own]], np.where(known.counts[:own] > 0, known.counts[:own] + 0.5, 0))
    mass[:own] = known.counts[:own] + 0.5
    parts = max(64, total["words"] // 100_000)
    vocabulary = spark.sparkContext.broadcast(known)
    weights, table = train_classes(learning, vocabulary, shape, parts)
    model = spark.sparkContext.broadcast(weights)
    everything = float(np.log10(total["tokens"] + 0.5 * (total["words"] + 1)))
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def score(key: tuple, block: pa.Table, rows: pa.Table) -> pa.Table:
        known, block = vocabulary.value, block.to_pylist()[0]
        others = len(block["kinds"])
        net = ClassModel(shape, known.start, model.value, others)
        counts = np.concatenate([known.counts, np.zeros(1 + others, np.int64)])
        kinds = np.concatenate([known.kinds, np.frombuffer(block["kinds"], np.uint8)])
        if len(rows):
            found, at = WordRows.read(rows), unsqueezed(rows["at"], np.int32)
            counts[known.start + 1 + at] = found.n
            net.weights[net.fixed :].reshape(others, -1)[np.repeat(at, found.sizes), found.places] = found.weights
        codes = np.frombuffer(pa.decompress(block["codes"], block["size"], "zstd"), np.int32)
        places = np.flatnonzero(codes != known.start)
        target = codes[places]
        log_counts, classes = np.log10(counts + 0.5)[target], kinds[target]
        gained = -np.log10(mass)[classes]
        for first in range(0, len(places), 4_096):  # so many places stay in the processor's cache
            part = slice(first, first + 4_096)
            shares = net.log_shares(net.features(codes, places[part], kinds))
            gained[part] += shares[np.arange(len(shares)), classes[part]] / np.log(10)
        ends = np.flatnonzero(target == known[END])
        sizes = np.diff(np.r_[-1, ends])
        owner = np.repeat(np.arange(len(ends)), sizes)
        of_text = lambda values: np.bincount(owner, values, len(ends))
        base = of_text(log_counts)
        return pa.table([
            pa.array(block["ids"], pa.int64()), pa.array(sizes), pa.array(of_text(counts[target] > 0).astype(np.int64)),
            pa.array(base - sizes * everything), pa.array(base + of_text(gained))], names)

    blocks = stored(coded_blocks(texts_of(docs, id_column, text_column), vocabulary, shape), "blocks")
    rows = rows_of_blocks(blocks, table, shape, parts)
    scored = blocks.drop("keys").groupBy("block").cogroup(rows.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
