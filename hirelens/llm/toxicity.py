"""Toxicity scores from a weighted grammar over clauses.

Words are read as classes: insult, threat, target, negation, reporting verb or other.
Finite-state transducers for negation, reported speech and targets rewrite the class
sequence of a clause and are composed into one machine; the weight it gives to the
clause is its score. Insult stems and their weights are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import batch_slices, id_and_text, slices, stored, with_workers
from hirelens.llm.word_hashes import hash_words, sequences

#: Words with a fixed class.
TARGETS = set("you your yourself he she they him her them du dich dir ihr tu te toi vous usted ustedes".split())
NEGATIONS = set("not no never nobody isn't aren't don't nicht kein keine pas jamais ningún nunca".split())
REPORTING = set("said says say told called calls wrote quoted sagte dit dijo".split())
THREATS = set("kill hurt beat destroy strangle stab shoot punish töten tuer matar".split())

WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
STEM_SIZES = (4, 5, 6, 8, 12)

# A transducer maps (state, class) to (next state, class put out, factor); "*" stands for any
# other class. State 0 is the start, and what has no arc passes unchanged and leads to state 0.
NEGATED = {(0, "negation"): (3, "negation", 1.0),
           (3, "insult"): (0, "insult", 0.3), (3, "threat"): (0, "threat", 0.3), (3, "*"): (2, "*", 1.0),
           (2, "insult"): (0, "insult", 0.3), (2, "threat"): (0, "threat", 0.3), (2, "*"): (1, "*", 1.0),
           (1, "insult"): (0, "insult", 0.5), (1, "threat"): (0, "threat", 0.5)}
REPORTED = {(0, "reporting"): (1, "reporting", 1.0), (1, "insult"): (1, "insult", 0.6),
            (1, "threat"): (1, "threat", 0.6), (1, "*"): (1, "*", 1.0)}
TARGETED = {(0, "target"): (3, "target", 1.0),
            (3, "insult"): (3, "insult", 1.5), (3, "threat"): (3, "threat", 1.5), (3, "*"): (2, "*", 1.0),
            (2, "insult"): (3, "insult", 1.5), (2, "threat"): (3, "threat", 1.5), (2, "*"): (1, "*", 1.0),
            (1, "insult"): (3, "insult", 1.25), (1, "threat"): (3, "threat", 1.25),
            # A threat needs somebody threatened, who may come up to three words later; it counts there.
            (0, "threat"): (6, "other", 1.0), (6, "target"): (3, "threat", 1.5), (6, "*"): (5, "*", 1.0),
            (5, "target"): (3, "threat", 1.5), (5, "*"): (4, "*", 1.0), (4, "target"): (3, "threat", 1.5)}


def step(machine: dict, state, symbol: str):
    """One move of a transducer or of a composed pair of them."""
    if isinstance(machine, tuple):
        first, second = machine
        left, passed, a = step(first, state[0], symbol)
        right, out, b = step(second, state[1], passed)
        return (left, right), out, a * b
    arc = machine.get((state, symbol)) or machine.get((state, "*")) or (0, "*", 1.0)
    return arc[0], symbol if arc[1] == "*" else arc[1], arc[2]


GRAMMAR = (TARGETED, (NEGATED, REPORTED))
START = (0, (0, 0))


@dataclass(frozen=True)
class ToxicityModel:
    """Stem weights, and the intercept and slope that turn a document's weight into a probability."""

    stems: dict[str, float]
    intercept: float = -3.0
    slope: float = 2.0

    def insult(self, word: str) -> float:
        """The weight of the word's longest known stem, or 0."""
        if word in self.stems:
            return self.stems[word]
        return next((self.stems[word[:n]] for n in reversed(STEM_SIZES) if word[:n] in self.stems), 0.0)

    def clause(self, words: list[str]) -> float:
        """The weight that the grammar gives to the words of one clause."""
        state, total = START, 0.0
        for word in words:
            weight = self.insult(word)
            symbol = ("insult" if weight else "threat" if word in THREATS else "target" if word in TARGETS
                      else "negation" if word in NEGATIONS else "reporting" if word in REPORTING else "other")
            state, out, factor = step(GRAMMAR, state, symbol)
            total += factor * (weight or 1.0) if out in ("insult", "threat") else 0.0
        return total

    def weight(self, text: str) -> float:
        """The sum over the text's clauses."""
        text = text.lower()
        heads = {w[:4] for w in WORDS.findall(text)}
        if heads.isdisjoint(self.heads) and heads.isdisjoint(w[:4] for w in THREATS):
            return 0.0
        return sum(self.clause(WORDS.findall(c)) for c in CLAUSE_END.split(text))

    @property
    def heads(self) -> frozenset[str]:
        """The first letters of all stems."""
        if "_heads" not in self.__dict__:
            object.__setattr__(self, "_heads", frozenset(s[:4] for s in self.stems))
        return self._heads


def _fit_line(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Logistic regression of ``y`` on one feature by Newton's method."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (p - y) + ridge * beta
        move = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2), grad)
        beta -= np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def stems_of(frames):
    """Each text's vote, and its words with their beginnings.

    Texts with the same smallest hash of three words in a row share a vote. A text's stems
    take many times its own room, so they are put out for a few texts at a time.
    """
    for frame in slices(frames, 500_000):
        hashes, begins = hash_words(frame["text"])
        runs = sequences(hashes, 3)
        keys, found = [], []
        for i, text in enumerate(frame["text"]):
            own = runs[begins[i]:max(begins[i], begins[i + 1] - 2)]
            keys.append(int(own.min() >> np.uint64(1)) if len(own) else -1)
            words = set(WORDS.findall(text.lower()))
            found.append(list(words | {w[:n] for w in words for n in STEM_SIZES if len(w) > n}))
        yield pd.DataFrame({"vote": keys, "toxic": frame["toxic"], "stems": found})


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = 10_000,
                   min_share: float = 0.015, min_purity: float = 0.9) -> ToxicityModel:
    """Learn insult stems and the score's scale from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null, which is skipped). Of its rows,
    the ``sample_size`` with the smallest hash of their id are used. A stem, the beginning
    of a word or a whole word, counts as an insult when it occurs in five and in ``min_share`` of the
    toxic documents and ``min_purity`` of the documents that hold it, after balancing the
    classes, are toxic. Each document has a bounded share in that, so the number of stems is bounded too. Documents that start a near copy of another have one vote together.
    Without toxic or without other labels only the fixed classes and scale are left.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_size))
    sample = stored(id_and_text(docs).join(F.broadcast(chosen), "doc_id"), "toxicity-sample")

    votes = (with_workers(sample).mapInPandas(stems_of, "vote long, toxic int, stems array<string>")
             .groupBy("vote", "toxic").agg(F.min("stems").alias("stems")))
    votes = stored(votes, "toxicity-votes")
    toxic, clean = votes.agg(F.count_if(F.expr("toxic = 1")), F.count_if(F.expr("toxic = 0"))).first()
    if not toxic or not clean:
        return ToxicityModel({})
    purity = F.expr(f"(t / {toxic}) / (t / {toxic} + (n + 0.5) / {clean})")
    rows = (votes.select(F.explode("stems").alias("stem"), "toxic").where("length(stem) >= 2")
            .groupBy("stem").agg(F.count_if(F.expr("toxic = 1")).alias("t"), F.count_if(F.expr("toxic = 0")).alias("n"))
            .where(F.col("t") >= max(5, min_share * toxic)).withColumn("purity", purity)
            .where(F.col("purity") >= min_purity).collect())
    model = ToxicityModel({r["stem"]: math.log(r["purity"] / (1 - r["purity"])) / 3 for r in rows})
    seen = sample.select(toxic_weight(model)("text").alias("weight"), "toxic").toPandas()
    return ToxicityModel(model.stems, *_fit_line(np.log1p(seen["weight"].to_numpy()), seen["toxic"].to_numpy(float)))


def toxic_weight(model: ToxicityModel):
    """A column function: the grammar's weight of a text, 0 for null."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = batch_slices(pa.record_batch([texts], ["text"]))
        return pa.array([model.weight(text or "") for part in parts for text in part["text"].to_pylist()], pa.float64())

    return weigh


def toxicity(text, model: ToxicityModel):
    """The chance from 0 to 1 that a text is toxic, as a column."""
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * F.log1p(toxic_weight(model)(text)))))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document; 0.5 and more is predicted toxic.

    Returns one row per input row: ``doc_id``, ``score`` and ``predicted`` (0 or 1). Texts
    without a matched clause, empty and null ones included, share the lowest score.
    """
    scored = with_workers(id_and_text(docs)).select("doc_id", toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not predicted toxic."""
    return with_workers(docs).where(toxicity("text", model) < 0.5)
