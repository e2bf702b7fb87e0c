"""A log-bilinear language model: learned from a corpus by many tasks, applied to whole texts.

Frequent words are classes of their own, all others share classes by their last letters; inside
such a class a word is as likely as its count says.  The vector predicted from the two words
before is multiplied with each class's vector.  Training contrasts real words with drawn ones
(noise-contrastive estimation), each partition on its own texts, and averages the results.
Afterwards matrix products over all pairs of contexts give the exact normalisation, so scores
are log-probabilities that sum to one over the vocabulary and one unseen word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import cut_lineage

#: Words with a class of their own, and classes for the others by their last two bytes.
OWN_CLASSES, SHARED_CLASSES = 1_500, 500
#: The most frequent words whose counts every worker holds; the other words are joined.
HEAD_WORDS = 50_000
#: The word before the last counts only as one of these frequent classes.
FAR_CLASSES = 64
WIDTH, NOISE, BATCH, RATE = 24, 64, 4_096, 0.1
END = 0


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class Vocabulary:
    """The frequent words with counts and classes, and totals of the corpus.

    Class 0 is the end of a text, the next ones are frequent words, the last are shared.
    """

    def __init__(self, head: list[tuple[bytes, int]], texts: int, tokens: int, distinct: int, shared: dict[int, tuple[int, int]]):
        self.index = {w: i for i, (w, _) in enumerate(head)}
        self.counts = np.array([n for _, n in head] or [0], np.int64)
        self.own = min(OWN_CLASSES, len(head))
        self.size = 1 + self.own + SHARED_CLASSES
        self.classes = np.array([i + 1 if i < self.own else self.shared_class(w) for i, (w, _) in enumerate(head)] or [0], np.int64)
        self.texts, self.tokens, self.distinct = texts, tokens, distinct
        # Tokens of each class, and log10 of the room that its words share.
        room = [shared.get(b, (0, 0)) for b in range(SHARED_CLASSES)]
        self.class_tokens = np.array([texts, *self.counts[: self.own], *(n for n, _ in room)], np.float64)
        self.room = np.array([0.0] * (1 + self.own) + [math.log10(n + v + 1) for n, v in room])

    def shared_class(self, word: bytes) -> int:
        return 1 + self.own + crc32(word[-2:]) % SHARED_CLASSES

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place in the head (-1: none) and class of every word."""
        get = self.index.get
        places = np.array([get(w, -1) for w in words], np.int64)
        classes = self.classes[places]
        for i in np.flatnonzero(places < 0).tolist():
            classes[i] = self.shared_class(words[i])
        return places, classes


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts; words are UTF-8 bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for t in batch[0].to_pylist():
                seen.update(words_of(t))
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    return docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """``counts`` as from ``count_words``, stored; ``texts`` is the number of texts."""
    head = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()]
    bucket = (F.crc32(F.expr("substring(word, -2, 2)")) % SHARED_CLASSES).alias("bucket")
    shared = {r.bucket: [r.n, r.v] for r in counts.groupBy(bucket).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    tokens, distinct = sum(n for n, _ in shared.values()), sum(v for _, v in shared.values())
    for w, n in head[:OWN_CLASSES]:
        of = shared[crc32(w[-2:]) % SHARED_CLASSES]
        of[0], of[1] = of[0] - n, of[1] - 1
    return Vocabulary(head, texts, tokens + texts, distinct + (texts > 0), {b: tuple(x) for b, x in shared.items()})


def _contexts(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class before each token, and pooled class before that; the end stands before a start."""
    near = np.concatenate([[END], classes[:-1]])
    near[starts] = END
    far = np.concatenate([[END], near[:-1]])
    far[starts] = END
    return near, np.minimum(far, FAR_CLASSES - 1)


class LogBilinear:
    """Vectors of the near and far context classes and of the predicted ones, and biases."""

    def __init__(self, vocabulary: Vocabulary):
        draw = np.random.default_rng(7)
        self.near = np.zeros((vocabulary.size, WIDTH), np.float32)
        self.far = np.zeros((FAR_CLASSES, WIDTH), np.float32)
        self.word = draw.normal(0, 0.5, (vocabulary.size, WIDTH)).astype(np.float32)
        share = vocabulary.class_tokens + 0.5
        self.bias = np.log(share / share.sum()).astype(np.float32)
        self.noise = self.bias.copy()

    def parts(self) -> list[np.ndarray]:
        return [self.near, self.far, self.word, self.bias]

    def train(self, classes: np.ndarray, starts: np.ndarray, speed: list[np.ndarray], draw: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation over the tokens of some texts."""
        near, far = _contexts(classes, starts)
        order, chance = draw.permutation(len(classes)), np.exp(self.noise.astype(np.float64))
        for at in range(0, len(order), BATCH):
            i = order[at : at + BATCH]
            drawn = draw.choice(len(chance), NOISE, p=chance / chance.sum())
            guess, real = self.near[near[i]] + self.far[far[i]], self.word[classes[i]]
            log_k = math.log(NOISE)
            up = 1 / (1 + np.exp((guess * real).sum(1) + self.bias[classes[i]] - self.noise[classes[i]] - log_k))
            down = -1 / (1 + np.exp(-(guess @ self.word[drawn].T + self.bias[drawn] - self.noise[drawn] - log_k)))
            to_guess = up[:, None] * real + down @ self.word[drawn]
            steps = [(0, near[i], to_guess), (1, far[i], to_guess),
                     (2, np.concatenate([classes[i], drawn]), np.concatenate([up[:, None] * guess, down.T @ guess])),
                     (3, np.concatenate([classes[i], drawn]), np.concatenate([up, down.sum(0)]))]
            for part, rows, slopes in steps:
                sort = np.argsort(rows, kind="stable")
                cuts = np.flatnonzero(np.diff(rows[sort], prepend=-1))
                rows, slope = rows[sort][cuts], np.add.reduceat(slopes[sort], cuts, axis=0)
                speed[part][rows] += slope**2
                self.parts()[part][rows] += RATE * slope / np.sqrt(speed[part][rows] + 1)

    def normalise(self) -> None:
        """Tables of log10 scores by near and far context, and of their normalisation."""
        ln10 = math.log(10)
        self.by_near = self.near @ self.word.T
        self.by_far = self.far @ self.word.T + self.bias
        self.total = np.empty((len(self.near), FAR_CLASSES), np.float32)
        for f in range(FAR_CLASSES):
            scores = self.by_near + self.by_far[f]
            top = scores.max(1, keepdims=True)
            self.total[:, f] = (top[:, 0] + np.log(np.exp(scores - top).sum(1))) / ln10
        self.by_near, self.by_far = self.by_near / ln10, self.by_far / ln10

    def log10(self, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        near, far = _contexts(classes, starts)
        return self.by_near[near, classes] + self.by_far[far, classes] - self.total[near, far]


def _flat(vocabulary: Vocabulary, texts: list[str | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch; places and classes of all its tokens, ends included; starts."""
    words = [words_of(t) for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words])
    places, classes = vocabulary.look_up([w for ws in words for w in [*ws, b""]])
    places[ends - 1], classes[ends - 1] = -2, END
    return words, places, classes, np.concatenate([[0], ends[:-1]])


def train_model(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> LogBilinear:
    """Train on all texts: each partition from the same start, then averaged by tokens."""
    model = LogBilinear(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        own, seen, draw = LogBilinear(known), 0, np.random.default_rng(11)
        speed = [np.zeros_like(p) for p in own.parts()]
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                _, _, classes, starts = _flat(known, batch[0][at : at + 512].to_pylist())
                own.train(classes, starts, speed, draw)
                seen += len(classes)
        if seen:
            yield _packed(np.concatenate([p.ravel() for p in own.parts()]).astype(np.float64) * seen, seen)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = None, 0
        for batch in batches:
            for weights, n in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                part = np.frombuffer(weights, np.float64)
                total, seen = part if total is None else total + part, seen + n
        if seen:
            yield _packed(total, seen)

    schema = "weights binary, seen bigint"
    fitted = cut_lineage(docs.select(text).mapInArrow(fit, schema), "fitted-parts")
    groups = max(1, math.isqrt(fitted.count()))
    sums = fitted.repartition(groups).mapInArrow(add, schema).repartition(1).mapInArrow(add, schema).collect()
    if sums:
        flat, at = np.frombuffer(sums[0].weights, np.float64) / sums[0].seen, 0
        for part in model.parts():
            part[:] = flat[at : at + part.size].reshape(part.shape)
            at += part.size
    model.normalise()
    return model


def _packed(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()], pa.binary()), "seen": pa.array([seen], pa.int64())})


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each whole text of ``docs`` with a model learned from the texts of ``training``.

    Columns: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are the
    words and one end.  ``base_score`` is the log10 probability by word counts alone, ``score``
    that of the model.  A null or empty text has only its end; repeated rows score alike.
    """
    counts = cut_lineage(count_words(training, text), "word-counts")
    vocabulary = learn_vocabulary(counts, training.count())
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, train_model(training, vocabulary, text)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        seen = np.append(np.log10(known.counts + 1.0), [math.log10(known.texts + 1), 0.0])  # by place; -2: end, -1: joined later
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                words, places, classes, starts = _flat(known, batch["text"].to_pylist())
                inside = np.where((places >= 0) & (classes <= known.own), 0.0, seen[places] - known.room[classes])
                inside[places == -2] = 0.0
                of_text = lambda x: np.add.reduceat(x, starts)
                ends = np.append(starts[1:], len(places)) - 1
                rest = [[w[i] for i in np.flatnonzero(places[a:b] == -1).tolist()] for w, a, b in zip(words, starts, ends)]
                yield pa.RecordBatch.from_arrays([
                    batch["row"], batch["doc_id"], pa.array(ends - starts + 1), pa.array(of_text((places >= 0).astype(np.int64)) + (known.texts > 0)),
                    pa.array(of_text(seen[places])), pa.array(of_text(model.log10(classes, starts).astype(np.float64) + inside)),
                    pa.array(rest, pa.list_(pa.binary()))], ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rest"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scored = cut_lineage(rows.mapInArrow(
        score, f"row bigint, doc_id {id_type}, n_tokens bigint, n_known bigint, base double, score double, rest array<binary>"), "scored-texts")
    # The counts of rarer words come from a join; each adds the same to both scores.
    rare = scored.dropDuplicates(["row"]).select("row", F.explode("rest").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + gain - F.col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.distinct + 1)).alias("base_score"),
        (F.col("score") + gain).alias("score"))
