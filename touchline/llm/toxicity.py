"""Toxicity from a weighted grammar of clauses rather than from single words.

One transducer turns words, inflected ones too, into signs: an insult, a threat, somebody addressed,
a negation, a report of speech.  Five small ones each follow one sign through a clause: a negation
counts for what comes after it, a report also for what follows its colon or quotation mark.
Composed, they give each clause a kind, such as "an insult at somebody, reported".  Each transducer adds its own weight to a clause; the weights are learned from labelled
documents, and so are the stems of insulting words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNS = INSULT, THREAT, TARGET, NEGATED, REPORTED = 1, 2, 4, 8, 16
STOP, COLON = 32, 64
#: Words of each sign in English, German, French and Spanish.  Stems of threats take the endings below.
THREATS = "kill hurt destroy beat burn shoot stab töt umbring verprügel tue frapp matar mato".split()
ENDINGS = "s es ed d t en e er st est te ing r z rai ra é ez ons ant é o an".split()
TARGETS = "you your he she they him her them du ihr dich dir euch tu te toi vous usted ustedes ti".split()
NEGATIONS = "not never no without nicht nie kein keine ne pas jamais nunca".split()
REPORTS = "said says say wrote writes called calls sagte sagt schrieb nannte dit écrit dijo escribió".split()

#: Beginnings of words that may be a stem; words are also counted whole.
STEM_LENGTHS = range(4, 11)
#: A stem must occur in this many toxic documents, and toxic documents must be the clear majority.
LEAST_DOCS, LEAST_SHARE = 6, 0.8
#: Pull of the clause weights towards zero, and steps that fit them.
RIDGE, STEPS = 0.5, 12
#: Words whose signs a worker remembers at once.
REMEMBERED = 1 << 19

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_TOKEN = re.compile(_WORD.pattern + r"|[.!?;:\n]")


def stems(text: str | None) -> set[str]:
    """A text's words, and their beginnings from four letters up to ten."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] for w in words for n in STEM_LENGTHS if n < len(w)}


def insult_stems(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> list[str]:
    """Words and word beginnings that occur in toxic documents nearly alone, counted over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, bad = Counter(), Counter()
            for t, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                (bad if label else seen).update(stems(t))
            keys = list(seen.keys() | bad.keys())
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array(keys, pa.string()), "clean": pa.array([seen[k] for k in keys], pa.int64()),
                "toxic": pa.array([bad[k] for k in keys], pa.int64())})

    rows = labelled.select(F.col(text).alias("text"), (F.col(toxic) == 1).alias("toxic")).where("toxic IS NOT NULL")
    counts = rows.mapInArrow(count, "stem string, clean bigint, toxic bigint").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    strong = counts.where((F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))))
    return sorted(r.stem for r in strong.select("stem").collect())


class Lexicon(dict):
    """The transducer from words to signs; signs of words met before are remembered."""

    def __init__(self, insults: list[str]):
        self.insults = set(insults)
        self.fixed = {w: sign for sign, words in ((TARGET, TARGETS), (NEGATED, NEGATIONS), (REPORTED, REPORTS)) for w in words}
        self.fixed |= {t + e: THREAT for t in THREATS for e in ["", *ENDINGS]} | dict.fromkeys(".!?;\n", STOP) | {":": COLON}

    def __reduce__(self):
        return Lexicon, (sorted(self.insults),)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        if word in self.fixed:
            sign = self.fixed[word]
        elif word.endswith(("n't", "n’t")):
            sign = NEGATED
        else:
            sign = INSULT if word in self.insults or any(word[:n] in self.insults for n in STEM_LENGTHS if n < len(word)) else 0
        self[word] = sign
        return sign


def _next(state: int, sign: int) -> int:
    """The composed transducers' state after one sign within a clause."""
    if sign in (NEGATED, REPORTED) and state & (INSULT | THREAT):
        return state  # it no longer refers to what was uttered before it
    return state | sign


class ClauseGrammar:
    """The transducers for one set of insulting stems, composed into one table of states."""

    def __init__(self, insults: list[str]):
        self.lexicon = Lexicon(insults)
        self.after = {(state, sign): _next(state, sign) for state in range(STOP) for sign in SIGNS}

    def clauses(self, text: str | None) -> list[int]:
        """Kinds of the clauses that hold an insult, or a threat at somebody."""
        found, state = [], 0
        for sign in filter(None, map(self.lexicon.__getitem__, _TOKEN.findall((text or "").lower() + "\n"))):
            if sign < STOP:
                state = self.after[state, sign]
                continue
            if state & INSULT or state & (THREAT | TARGET) == THREAT | TARGET:
                found.append(state)
            # What follows the colon of a report is reported as well.
            state = state & REPORTED if sign == COLON else 0
        return found

    def counts(self, text: str | None) -> list[int]:
        """Number of matched clauses, and of those with each sign."""
        found = self.clauses(text)
        return [len(found), *[sum(1 for kind in found if kind & sign) for sign in SIGNS]]


class ToxicityModel:
    """The grammar, the weight of each of its transducers, and that of a text without any match."""

    def __init__(self, grammar: ClauseGrammar, counts: np.ndarray, clean: np.ndarray, toxic: np.ndarray):
        """Fits a logistic model to the ``counts`` of ``clean`` and ``toxic`` documents, a line for each kind."""
        x = np.column_stack([np.ones(len(counts)), np.log1p(counts.reshape(-1, 1 + len(SIGNS)))])
        pull = np.diag([1e-3] + [RIDGE] * (x.shape[1] - 1))
        weights, total = np.zeros(x.shape[1]), clean + toxic
        weights[0] = np.log((toxic.sum() + 0.1) / (clean.sum() + 1))
        for _ in range(STEPS if len(x) else 0):
            share = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (toxic - total * share) - pull @ weights
            weights = weights + np.linalg.solve(x.T @ (x * (total * share * (1 - share))[:, None]) + pull, slope)
        self.grammar, self.weights = grammar, weights

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + np.log1p(self.grammar.counts(text)) @ self.weights[1:], -30, 30))))


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from rows with a text and a label of 0 or 1; rows with a null label are left out.

    ``labelled`` is read twice and its distinct clause counts are gathered, so it should be a table
    or a join that costs little, of a bounded number of rows (see ``labelled_sample``).  Null texts
    count as empty, repeated rows count each time, and an empty table gives a model that finds nothing.
    """
    grammar = ClauseGrammar(insult_stems(labelled, text, toxic))
    counts = F.arrow_udf(lambda texts: pa.array([grammar.counts(t) for t in texts.to_pylist()], pa.list_(pa.int32())), "array<int>")
    kinds = labelled.where(F.col(toxic).isNotNull()).select(counts(text).alias("counts"), F.col(toxic).alias("toxic"))
    rows = kinds.groupBy("counts").agg(F.count_if(F.col("toxic") != 1).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).collect()
    return ToxicityModel(grammar, *(np.array([r[i] for r in rows], float) for i in range(3)))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, most: int = 40_000) -> DataFrame:
    """``docs`` that have a label, or about ``most`` of them, chosen by a hash of their id.

    ``labels (<id>, ...)`` of the chosen ones are few enough to be sent to every task, so that no
    text is moved.
    """
    n = labels.count()
    if n > most:
        labels = labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(1_000_000 * most / n))
    return docs.join(F.broadcast(labels), id_column)


def toxicity_score(model: ToxicityModel, docs: DataFrame, text: str = "text") -> Column:
    """How likely a text is toxic (0 to 1) by its clauses; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64()), "double")(F.col(text))
