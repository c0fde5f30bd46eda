"""Score texts for toxicity by a learned lexicon, misspellings included.

The lexicon is learned from labelled texts: words, and beginnings of words,
that are far more frequent in toxic ones. Occurrences between the same two
neighbours count once, so copied passages don't lend weight to the words in
them. The lexicon forms a trie. Levenshtein automata are intersected with it:
a state is a set of trie nodes with the edits spent to get there, and states
are worked out as words ask for them. Most words leave the automaton after a
few letters.

Each hit is scored by the window of words around it: other hits nearby add to
it, standing within quotation marks makes it a mention rather than abuse. A
logistic model turns the scores of a text into a probability.

Words are runs of letters, lower-cased. Where one or two digits or signs stand
between letters, the whole is also tried as one misspelled word. A null or empty text has no hits and
gets the probability of a text without any. Without labels of both kinds the
score is the share of toxic labels, or 0. Ids must be unique; labels that are
null are left out. Columns other than the id and the text never reach a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultmart.llm.language import fold
from vaultmart.session import stored

#: Labelled texts that a model learns from at most, chosen by a hash of their ids.
MAX_LABELLED = 10_000
#: Terms of the lexicon at most, and how surely each must be tied to toxic texts (log-likelihood ratio).
MAX_TERMS = 2_000
LEAST_EVIDENCE = 10.0
#: Share of a term's occurrences that are in toxic texts, at least.
LEAST_SHARE = 0.75
#: Letters of the word beginnings that are tried as terms.
STEMS = (4, 5, 6)
#: Words on either side of a hit that are its context.
CONTEXT = 8
#: Words that a worker remembers as harmless.
MAX_HARMLESS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
#: Words with only one or two digits or signs between each and the next.
_CHAIN = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:(?:[^\w\s]|[\d_]){1,2}+[^\W\d_]++)++")
#: Passages from an opening mark to its closing mark. Apostrophes between letters are no marks.
_QUOTED = re.compile(
    r"""(?<![^\s(\[{<"'“„«»‹›‘‚/–—-])(?:
    "(?=\S)[^"]*+" | ”(?=\S)[^”]*+” | [“„](?=\S)[^“”„]*+[“”] | «[^«»]*+» | »(?=\S)[^«»]*+« | ‹[^‹›]*+› | ›(?=\S)[^‹›]*+‹
    | ['‘’‚](?=\S)(?:[^'‘’]|(?<=[^\W\d_])['’](?=[^\W\d_]))*+['‘’]
    )""",
    re.VERBOSE,
)


def allowed_edits(letters: int) -> int:
    """Edits that a word may be away from a term of this length."""
    return 0 if letters < 5 else 1 if letters < 9 else 2


class Lexicon:
    """A trie of terms, walked by words through Levenshtein automata. Terms that end with ``*`` match beginnings."""

    def __init__(self, terms: dict[str, float]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._longest = [0]
        self._ends: dict[int, tuple[int, float]] = {}
        self._stems: dict[int, float] = {}
        for term, weight in terms.items():
            node, letters = 0, term.removesuffix("*")
            reach = 0 if term.endswith("*") else len(letters)
            for letter in letters:
                self._longest[node] = max(self._longest[node], reach)
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._longest.append(0)
                node = self._children[node][letter]
            self._longest[node] = max(self._longest[node], reach)
            if term.endswith("*"):
                self._stems[node] = weight
            else:
                self._ends[node] = len(letters), weight
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """Number a state, after adding the nodes reached by leaving letters out."""
        best: dict[int, int] = {}
        queue = list(reached)
        while queue:
            node, edits = queue.pop()
            if edits >= best.get(node, 9) or edits > allowed_edits(self._longest[node]):
                continue
            best[node] = edits
            queue += [(child, edits + 1) for child in self._children[node].values()]
        state = frozenset(best.items())
        if state not in self._states:
            self._states[state] = len(self._sets) if state else -1
            if state:
                self._sets.append(state)
                self._moves.append({})
        return self._states[state]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._sets[state]:
            reached.add((node, edits + 1))
            for own, child in self._children[node].items():
                reached.add((child, edits + (own != letter)))
        following = self._state(reached)
        self._moves[state][letter] = following
        return following

    def match(self, word: str) -> tuple[float, bool] | None:
        """Return the weight of the term that a word stands for and whether it is written correctly."""
        node = 0
        for letter in word:
            node = self._children[node].get(letter, -1)
            if node < 0:
                break
            if node in self._stems:
                return self._stems[node], True
        state = self._start
        for letter in word:
            following = self._moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state < 0:
                return None
        found = [
            (edits, -self._ends[node][1]) for node, edits in self._sets[state]
            if node in self._ends and edits <= allowed_edits(self._ends[node][0])
        ]
        return (-min(found)[1], min(found)[0] == 0) if found else None


class HitScorer:
    """Finds lexicon hits in texts and sums them up as features."""

    FEATURES = 4

    def __init__(self, terms: dict[str, float]) -> None:
        self._lexicon = Lexicon(terms)
        self._harmless: set[str] = set()
        self._hits: dict[str, tuple[float, bool]] = {}

    def _look_up(self, words: set[str]) -> None:
        """Match the words not met before."""
        for word in words - self._harmless:
            if word not in self._hits:
                if found := self._lexicon.match(word):
                    self._hits[word] = found
                else:
                    self._harmless.add(word)

    def _disguised(self, text: str) -> list[tuple[int, int]]:
        """Return where terms have digits or signs between their letters, without those that have a hit as a part."""
        found = []
        for chain in _CHAIN.finditer(text):
            parts = [m.span() for m in _WORD.finditer(text, *chain.span())]
            first = 0
            while first < len(parts) - 1:
                following = first + 1
                # A term is at most two edits away, and each digit or sign is one.
                for last in range(first + 1, min(first + 3, len(parts))):
                    start, end = parts[first][0], parts[last][1]
                    own = parts[first : last + 1]
                    if end - start - sum(b - a for a, b in own) > 2 or any(text[a:b] in self._hits for a, b in own):
                        break
                    self._look_up({text[start:end]})
                    if text[start:end] in self._hits:
                        found.append((start, end))
                        following = last + 1
                        break
                first = following
        return found

    def features(self, text: str) -> list[float]:
        """Log sums of plain, misspelled and quoted hits, and the highest score of any."""
        text = text.lower()
        words = _WORD.findall(text)
        distinct = set(words)
        self._look_up(distinct)
        disguised = self._disguised(text)
        if len(self._harmless) > MAX_HARMLESS:
            self._harmless = set()
        if not disguised and self._hits.keys().isdisjoint(distinct):
            return [0.0] * self.FEATURES
        spans = [m.span() for m in _WORD.finditer(text)]
        if disguised:
            starts, inner = dict(disguised), {m.start() for span in disguised for m in _WORD.finditer(text, *span)}
            spans = [(a, starts.get(a, b)) for a, b in spans if a in starts or a not in inner]
            words = [text[a:b] for a, b in spans]
        places = [i for i, word in enumerate(words) if word in self._hits]
        plain = misspelled = quoted = top = 0.0
        left = right = 0
        for at in places:
            while places[left] < at - CONTEXT:
                left += 1
            while right < len(places) and places[right] <= at + CONTEXT:
                right += 1
            weight, correct = self._hits[words[at]]
            score = weight * (1 + (right - left - 1) / 4)
            start = spans[at - CONTEXT - 1][1] if at > CONTEXT else 0
            end = spans[at + CONTEXT + 1][0] if at + CONTEXT + 1 < len(spans) else len(text)
            own_start, own_end = spans[at][0] - start, spans[at][1] - start
            if any(m.start() < own_start and own_end < m.end() for m in _QUOTED.finditer(text[start:end])):
                quoted += score
                continue
            top = max(top, score if correct else score / 2)
            plain, misspelled = (plain + score, misspelled) if correct else (plain, misspelled + score)
        return [*np.log1p([plain, misspelled, quoted]).tolist(), top]


_scorers: dict[int, HitScorer] = {}


def worker_scorer(key: int, terms: dict[str, float]) -> HitScorer:
    """Return this worker's scorer of these terms, so that later tasks know the words that earlier ones met."""
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = HitScorer(terms)
    return _scorers[key]


@dataclass
class Model:
    """A lexicon with weights, and the logistic model: a constant, then one factor per feature."""

    terms: dict[str, float]
    factors: np.ndarray


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Find the words and word beginnings that mark toxic texts in ``labelled`` (text, toxic)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                words, before, after, toxic = [], [], [], []
                for text, label in zip(part.column(0), part.column(1).to_pylist()):
                    if own := _WORD.findall((text.as_py() or "").lower()):
                        words += own
                        before += ["", *own[:-1]]
                        after += [*own[1:], ""]
                        toxic += [label] * len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array(before, pa.string()), pa.array(after, pa.string()), pa.array(toxic, pa.int32())],
                    ["word", "before", "after", "toxic"],
                )

    words = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "word string, before string, after string, toxic int")
    places = words.select("word", F.xxhash64("before", "after").alias("place"), "toxic").distinct()
    counts = stored(places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")), "words")
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    terms = counts.select(F.explode(F.array_compact(F.array("word", *stems))).alias("term"), "toxic", "other")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic > 0")
    total = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not total[0] or not total[1]:
        return {}
    share = F.col("toxic") / (F.col("toxic") + F.col("other"))
    usual = total[0] / (total[0] + total[1])
    part = lambda count, own, expected: F.when(F.col(count) > 0, F.col(count) * F.log(own / expected)).otherwise(0.0)
    evidence = part("toxic", share, usual) + part("other", 1 - share, 1 - usual)
    weight = F.log((F.col("toxic") + 0.5) / (total[0] + 1)) - F.log((F.col("other") + 0.5) / (total[1] + 1))
    chosen = terms.where((evidence >= LEAST_EVIDENCE) & (share >= LEAST_SHARE)).select("term", weight.alias("weight"), evidence.alias("evidence"))
    return {row.term: row.weight for row in chosen.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect()}


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic model by Newton's method, with factors held towards 0."""
    rows = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([1e-3] + [1e-1] * features.shape[1])
    factors = np.zeros(rows.shape[1])
    for _ in range(40):
        chance = 1 / (1 + np.exp(-np.clip(rows @ factors, -30, 30)))
        slope = rows.T @ (labels - chance) - penalty @ factors
        step = np.linalg.solve(rows.T @ (rows * (chance * (1 - chance))[:, None]) + penalty, slope)
        factors += step
        if np.abs(step).max() < 1e-8:
            break
    return factors


def hit_features(docs: DataFrame, terms: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, features) for every text."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    key = hash(tuple(terms.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = worker_scorer(key, shared.value).features
        for batch in batches:
            rows = [features(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [id_col, "features"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("features", T.ArrayType(T.DoubleType()))])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the texts of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic)."""
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    labelled = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled")
    terms = learn_terms(labelled)
    rows = hit_features(labelled, terms).join(labelled.select("doc_id", "toxic"), "doc_id").select("features", "toxic").collect()
    features = np.array([row.features for row in rows]).reshape(-1, HitScorer.FEATURES)
    toxic = np.array([row.toxic for row in rows], float)
    if len(set(toxic.tolist())) < 2:
        return Model(terms, np.array([30.0 if toxic.any() else -30.0, *[0.0] * HitScorer.FEATURES]))
    return Model(terms, fit_logistic(features, toxic))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, score): the probability that each text is toxic."""
    constant, *factors = model.factors.tolist()
    total = F.lit(constant)
    for i, factor in enumerate(factors):
        total = total + F.col("features")[i] * factor
    return hit_features(docs, model.terms, id_col, text_col).select(id_col, (1 / (1 + F.exp(-total))).alias("score"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled documents and score all: (doc_id, held_out, score, predicted)."""
    model = learn(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
