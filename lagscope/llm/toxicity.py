"""Toxicity scores from a learned lexicon, tolerant of misspellings.

Fitting reads a bounded sample of labelled documents.  Words are counted by
the number of different words that precede them, so a document copied a
thousand times does not make its own vocabulary look toxic.  Words that are
significantly more common in toxic documents form the lexicon.

Scoring finds lexicon terms, also with one typing error, through a
Levenshtein automaton over the lexicon's trie.  Each hit is judged by the
words around it: a term inside quotation marks, or after a reporting verb,
counts as quoted and has its own weight in the final logistic score.

Null and empty texts have no hits and get the score of a text without words.
Unlabelled tables, or labels of one class only, give a constant score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import fresh_name, id_remainder, read_table, stored
from lagscope.llm.fuzzy_lexicon import FuzzyLexicon

# Labelled documents used for fitting, at most: the size of the model and the
# cost of fitting do not depend on the corpus beyond this.
MAX_FIT_ROWS = 20_000
THRESHOLD = 0.7

QUOTE_MARKS = "\"“”„«»‹›‘’"
EDGES = QUOTE_MARKS + "'`.,;:!?()[]{}<>#*$%&|_-~+=/\\@^…"
# Verbs that introduce somebody else's words, in the four languages covered.
REPORTING = frozenset(
    "said says wrote writes called quoted sagte schrieb zitierte dit écrit cité dijo escribió citó".split()
)
# What ends a quotation, by the mark that opens it.
CLOSING = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«", "‹": "›", "›": "‹", "‘": "’"}
LONGEST_QUOTATION = 60
SENTENCE_ENDS = (".", "!", "?", "…")
MEMO_SIZE = 400_000
N_FEATURES = 5


@dataclass
class ToxicityModel:
    """Weights of terms, of their misspellings, and logistic coefficients."""

    terms: dict[str, float] = field(default_factory=dict)
    misspelt: dict[str, float] = field(default_factory=dict)
    coefficients: list[float] = field(default_factory=lambda: [-2.0] + [0.0] * N_FEATURES)


def normalised(word: str) -> str:
    return word.strip(EDGES)


def quotations(words: list[str]) -> list[bool]:
    """For every word, whether it stands between an opening mark and that mark's own end.

    Marks open at the start of a word and close at its end, so an apostrophe
    inside a word does neither.  A quotation that is not closed within
    LONGEST_QUOTATION words is none.
    """
    quoted = [False] * len(words)
    closing, start = "", 0
    for at, word in enumerate(words):
        if closing and at - start >= LONGEST_QUOTATION:
            closing = ""
        if not closing and word[0] in CLOSING:
            closing, start = CLOSING[word[0]], at
            word = word[1:]
        if closing and any(mark in closing for mark in word[len(word.rstrip(EDGES)) :]):
            quoted[start : at + 1] = [True] * (at + 1 - start)
            closing = ""
    return quoted


def is_reported(words: list[str], at: int) -> bool:
    """Whether one of the two words before, in the same sentence, is a reporting verb."""
    for word in reversed(words[max(0, at - 2) : at]):
        if word.rstrip(QUOTE_MARKS + ")]")[-1:] in SENTENCE_ENDS:
            return False
        if normalised(word) in REPORTING:
            return True
    return False


class Scorer:
    """Features of whole texts under one model; lives in a Python worker."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.lexicon = FuzzyLexicon(model.terms)
        self.memo: dict[str, float] = {}

    def weight(self, word: str) -> float:
        """Evidence of a word as it stands in the text; 0 for most words."""
        core = normalised(word)
        found = self.lexicon.match(core) if core else None
        if found is None:
            return 0.0
        term, errors = found
        return self.model.misspelt.get(term, 0.0) if errors else self.model.terms[term]

    def features(self, text: str | None) -> list[float]:
        words = text.lower().split() if text else []
        if len(self.memo) > MEMO_SIZE:
            self.memo.clear()
        memo = self.memo
        hits = {}
        for word in set(words):
            if word in memo:
                found = memo[word]
            else:
                found = memo[word] = self.weight(word)
            if found:
                hits[word] = found
        abusive = quoted = 0.0
        if hits:
            between = quotations(words)
            for at, word in enumerate(words):
                if word in hits:
                    if between[at] or is_reported(words, at):
                        quoted += hits[word]
                    else:
                        abusive += hits[word]
        return [
            math.log1p(abusive),
            math.log1p(quoted),
            math.log1p(len(words)),
            100 * abusive / (len(words) + 50),
            float(len(hits) > 1),
        ]

    def score(self, features: np.ndarray) -> np.ndarray:
        c = np.asarray(self.model.coefficients)
        return 1 / (1 + np.exp(-np.clip(c[0] + features @ c[1:], -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Text and toxic flag of at most `max_rows` labelled documents."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    # At most max_rows ids: small enough to send to every executor.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _word_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), 500):
            words, contexts, flags = [], [], []
            for text, toxic in zip(pdf["text"][start : start + 500], pdf["toxic"][start : start + 500]):
                own = [w for w in map(normalised, (text or "").lower().split()) if w]
                pairs = set(zip(own, [""] + own))
                words += [w for w, _ in pairs]
                contexts += [c for _, c in pairs]
                flags += [toxic] * len(pairs)
            if words:
                yield pd.DataFrame({"word": words, "context": contexts, "toxic": flags})


def word_statistics(sample: DataFrame) -> DataFrame:
    """Per word: different preceding words in toxic (t) and clean (c) texts."""
    pairs = sample.mapInPandas(_word_contexts, "word string, context string, toxic int")
    return (
        pairs.groupBy("word", "context")
        .agg(F.max("toxic").alias("t"), (1 - F.min("toxic")).alias("c"))
        .groupBy("word")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    )


def fit_lexicon(statistics: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Significant terms with their log odds, and the odds of their misspellings.

    A word joins when its log-likelihood ratio would be surprising even as
    the best of all words tested, and it is at least four times as common in
    toxic texts as in clean ones.  Words one error away from a term count as
    evidence as far as such words do not turn up in clean texts: a term with
    many innocent neighbours gives its misspellings no weight.
    """
    total = statistics.agg(F.sum("t"), F.sum("c"), F.count(F.when(F.col("t") >= 3, 1))).first()
    toxic, clean, tested = (total[0] or 0) + 1, (total[1] or 0) + 1, total[2]
    share = toxic / (toxic + clean)
    t, c = F.col("t").cast("double"), F.col("c").cast("double")
    odds = F.log((t + 0.5) / toxic) - F.log((c + 0.5) / clean)
    ratio = 2 * (
        t * F.log(t / ((t + c) * share))
        + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0.0)
    )
    known = statistics.where(t >= 3).where(odds >= math.log(4)).where(ratio >= 2 * math.log(2 * tested + 2))
    terms = {r[0]: r[1] for r in known.select("word", odds).collect()}
    if not terms:
        return {}, {}

    def near(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = FuzzyLexicon(terms)
        for batch in words:
            yield batch.map(lambda w: next((t for t, errors in [lexicon.match(w) or ("", 0)] if errors), None))

    term_near = F.pandas_udf(near, "string")
    found = statistics.select(term_near("word").alias("term"), "t", "c").where("term IS NOT NULL")
    seen = {r[0]: r[1:] for r in found.groupBy("term").agg(F.sum("t"), F.sum("c")).collect()}
    misspelt = {}
    for term, weight in terms.items():
        t_near, c_near = seen.get(term, (0, 0))
        innocent = c_near * toxic / clean / (1 + t_near)
        misspelt[term] = weight * max(0.0, 1 - innocent)
    return terms, misspelt


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> list[float]:
    """Ridge logistic regression by Newton steps; x has one row per text."""
    design = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(design.shape[1])
    penalty = np.full(len(beta), ridge)
    penalty[0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - penalty * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return [float(b) for b in beta]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> ToxicityModel:
    """Learn a model from `labels` (doc_id, toxic 0/1) of some of the documents.

    At most `max_rows` labelled documents are used, chosen by a hash of their
    id.  Labels other than 0 and 1 are ignored.
    """
    sample = stored(labelled_sample(docs, labels, max_rows), "toxicity-sample")
    terms, misspelt = fit_lexicon(stored(word_statistics(sample), "toxicity-words"))
    model = ToxicityModel(terms, misspelt)
    names = [f"f{i}" for i in range(N_FEATURES)]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for pdf in batches:
            rows = [scorer.features(t) for t in pdf["text"]]
            yield pd.DataFrame(rows, columns=names).assign(toxic=pdf["toxic"].to_numpy())

    schema = ", ".join(f"{n} double" for n in names) + ", toxic int"
    rows = sample.mapInPandas(measure, schema).toPandas()  # max_rows rows of a few numbers
    if rows["toxic"].nunique() == 2:
        model.coefficients = fit_logistic(rows[names].to_numpy(float), rows["toxic"].to_numpy(float))
    return model


def toxicity_score(model: ToxicityModel):
    """A Spark function giving the score (0 to 1) of a text column."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for batch in texts:
            rows = np.array([scorer.features(t) for t in batch], float).reshape(-1, N_FEATURES)
            yield pd.Series(scorer.score(rows))

    return F.pandas_udf(score, "double")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that a model may learn from; every third id is held out."""
    return read_table(spark, data_dir, "labels").where(id_remainder(3) != 1)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out of fitting."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(fit_toxicity(docs, training_labels(spark, data_dir)))
    scored = docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`, with all their columns."""
    name = fresh_name(docs, "toxicity")
    return docs.withColumn(name, toxicity_score(model)("text")).where(F.col(name) < threshold).drop(name)
