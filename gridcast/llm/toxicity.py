"""Toxicity scores from a string-kernel support vector machine.

Insults are often disguised: stretched, spelled with inserted characters, split by
dots or spaces, or given new endings. A *subsequence kernel* compares two terms by
the three-letter subsequences they share, gaps included, each letter of extra span
counting less. The classifier sees a text through *landmarks*: terms that are
typical of one class in the labelled sample. A text's kernel value for a landmark
is that of its most similar term, and the Nyström map turns the landmark values
into features for a linear machine.

The more terms a text has, the more of them resemble a landmark by chance. So long
texts are read in passages of about the length of the texts that the machine was
fitted on, and a text's odds of being toxic are the mean of its passages' odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast.llm.token_blocks import materialised
from gridcast.llm.words import WORD, prepared, slices, split_words

#: Longest span of a shared subsequence of three letters, and the weight of each letter of span.
SPAN, DECAY = 6, 0.6
#: Letters that are compared at once; longer terms are compared in pieces that overlap by half.
PIECE = 8
#: Stands before the first letter of a term, so that its beginning differs from the same letters further inside.
START = "^"
#: The kernel is raised to this power, which sets equal terms further apart from merely similar ones.
POWER = 3
#: Kernel values up to this count as no likeness.
NEAR = 0.3
#: Distinct words whose kernel values a worker remembers (some 250 bytes each), and terms compared at once.
REMEMBERED, COMPARED = 200_000, 2_000
#: A passage length that no text reaches.
WHOLE = 1 << 40
#: Lengths of the beginnings of terms that may become landmarks; many endings share a beginning.
STEMS = (4, 5, 6, 7)
#: Digits and signs that stand in for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_TRIPLES = np.array([(a, a + i, a + j) for j in range(2, SPAN) for i in range(1, j) for a in range(PIECE - j)]).T
_WEIGHT = DECAY ** (_TRIPLES[2] - _TRIPLES[0] + 1.0)


def _pieces(terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three-letter subsequences of each piece as numbers (-1 past its end), its length in kernel space, its term."""
    pieces, owner = [], []
    for i, t in enumerate(terms):
        t = START + t
        for at in range(0, max(len(t) - PIECE // 2, 1), PIECE // 2):
            pieces.append(t[at:at + PIECE])
            owner.append(i)
    letters = np.array(pieces, dtype=f"U{PIECE}").view(np.uint32).reshape(len(pieces), PIECE).astype(np.int64)
    latin = (letters >= 97) & (letters <= 122)
    code = np.where(latin, letters - 96, np.where(letters > 0, 27 + letters % 37, 0))
    first, second, third = (code[:, k] for k in _TRIPLES)
    triples = np.where(third > 0, first << 12 | second << 6 | third, -1)
    return triples, np.sqrt((triples >= 0) @ _WEIGHT ** 2), np.array(owner, np.int64)


@dataclass
class Landmarks:
    """Landmark terms of up to seven letters, with the weights of their subsequences."""

    terms: list[str]

    def __post_init__(self) -> None:
        triples, norm, _ = _pieces([t[:PIECE - 1] for t in self.terms])
        found = np.unique(triples[triples >= 0])
        self.column = np.full(1 << 18, -1, np.int64)
        self.column[found] = np.arange(len(found))
        self.weights = np.zeros((len(found), len(self.terms)), np.float32)
        row, at = np.nonzero(triples >= 0)
        np.add.at(self.weights, (self.column[triples[row, at]], row), _WEIGHT[at] / norm[row])
        self.most = np.append(self.weights.max(1), 0) if len(found) else np.zeros(1)

    def kernel(self, terms: list[str]) -> np.ndarray:
        """Normalised kernel of each term with each landmark: that of its most similar piece, 1 at most.

        Pieces that cannot reach ``NEAR`` for any landmark before the kernel is raised are left at 0.
        """
        out = np.zeros((len(terms), len(self.terms)), np.float32)
        for start in range(0, len(terms), COMPARED):
            triples, norm, owner = _pieces(terms[start:start + COMPARED])
            column = np.where(triples >= 0, self.column[triples], -1)
            column[(self.most[column] * _WEIGHT).sum(1) <= NEAR * norm] = -1
            row, at = np.nonzero(column >= 0)
            cuts = np.flatnonzero(np.diff(row, prepend=-1))
            if len(cuts):
                shared = self.weights[column[row, at]] * _WEIGHT[at, None].astype(np.float32)
                k = np.add.reduceat(shared, cuts) / norm[row[cuts], None]
                np.maximum.at(out, start + owner[row[cuts]], np.minimum(k, 1).astype(np.float32) ** POWER)
        return out


def term_of(word: str) -> str:
    """A word in lower case and reduced to its letters; disguises are undone in words that have a letter."""
    term = word.lower().strip(".,;:?\"'()")
    if term.isalpha() or not any(map(str.isalpha, term)):
        return term if term.isalpha() else ""
    return "".join(filter(str.isalpha, term.translate(DISGUISES)))


class TermReader:
    """Turns texts into kernel values, computing those of each distinct word once."""

    def __init__(self, landmarks: Landmarks):
        self.landmarks = landmarks
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = [np.zeros((1, len(self.landmarks.terms)), np.float32)]
        self.n_rows = 1

    def _learn(self, words: list[str]) -> None:
        """Remember each word's row of kernel values: 0 if nothing is near, minus the letter for single letters."""
        terms = [term_of(w) for w in words]
        longer = sorted({t for t in terms if len(t) > 2})
        kernel = self.landmarks.kernel(longer)
        near = np.flatnonzero(kernel.max(1) > NEAR ** POWER) if longer else np.empty(0, np.int64)
        row = {longer[k]: self.n_rows + i for i, k in enumerate(near.tolist())}
        self.rows.append(kernel[near])
        self.n_rows += len(near)
        self.known.update((w, -ord(t) if len(t) == 1 else row.get(t, 0)) for w, t in zip(words, terms))

    def look_up(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = words
        if new:
            self._learn(new)
        return np.array([self.known[w] for w in words], np.int64)

    def features(self, texts: pa.Array, passage: int) -> tuple[np.ndarray, np.ndarray]:
        """For each passage and landmark, the kernel value of the passage's most similar term; where each text starts.

        Texts are read in equal passages of about ``passage`` words, at least one
        for each text. A run of three or more single letters is read as one term
        of the passage it starts in, so that spaced-out words are seen.
        """
        words, lengths = split_words(texts)
        parts = np.maximum((lengths + passage // 2) // passage, 1)
        starts = np.cumsum(parts) - parts
        out = np.zeros((parts.sum(), len(self.landmarks.terms)), np.float32)
        if not len(words):
            return out, starts
        coded = words.dictionary_encode()
        row = self.look_up(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        doc = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        part = starts[doc] + place * parts[doc] // lengths[doc]
        edge = np.flatnonzero(np.diff(np.where(row < 0, doc + 1, 0), prepend=0, append=0))
        runs = [(a, b) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()) if row[a] < 0 and b - a >= 3]
        if runs:
            joined = ["".join(map(chr, -row[a:b])) for a, b in runs]
            kernel = self.landmarks.kernel(joined)
            np.maximum.at(out, part[[a for a, _ in runs]], np.where(kernel > NEAR ** POWER, kernel, 0))
        near = row > 0
        row, part = row[near], part[near]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        if len(cuts):
            self.rows = [np.concatenate(self.rows)]
            out[part[cuts]] = np.maximum(out[part[cuts]], np.maximum.reduceat(self.rows[0][row], cuts))
        return out, starts


def _reader(terms: tuple[str, ...]) -> TermReader:
    return TermReader(Landmarks(list(terms)))


@dataclass
class ToxicityModel:
    """Landmarks, their Nyström map, a linear machine with a probability scale, and the words in a passage."""

    landmarks: Landmarks
    map: np.ndarray
    weights: np.ndarray
    scale: tuple[float, float]
    passage: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic.

        If one passage of a toxic text is toxic and any of them may be it, the
        text's odds are the mean of its passages' odds, however many there are.
        """
        x, starts = prepared(_reader, tuple(self.landmarks.terms)).features(texts, self.passage)
        margin = x @ self.map @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(np.clip(self.scale[0] * margin + self.scale[1], -30, 30))
        odds = np.add.reduceat(odds, starts) / np.diff(starts, append=len(odds))
        return odds / (1 + odds)


def fit_machine(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, tuple[float, float]]:
    """Linear support vector machine (squared hinge, classes weighted equally) and its logistic scale."""
    a = np.column_stack([x, np.ones(len(x))])
    sign = np.where(y > 0, 1.0, -1.0)
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w = np.zeros(a.shape[1])
    for _ in range(50):
        active = sign * (a @ w) < 1
        b = a[active] * share[active, None]
        new = np.linalg.solve(b.T @ a[active] + ridge * np.eye(len(w)), b.T @ sign[active])
        if np.abs(new - w).max() < 1e-9:
            break
        w = (new + w) / 2
    margin = a @ w
    slope, shift = 1.0, 0.0
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(100):
        p = 1 / (1 + np.exp(-(slope * margin + shift)))
        g = np.array([((p - target) * margin).sum(), (p - target).sum()])
        v = np.maximum(p * (1 - p), 1e-9)
        h = np.array([[(v * margin ** 2).sum(), (v * margin).sum()], [(v * margin).sum(), v.sum()]])
        step = np.linalg.solve(h + 1e-3 * np.eye(2), g)
        slope, shift = slope - np.clip(step[0], -2, 2), shift - np.clip(step[1], -2, 2)
    return w, (float(slope), float(shift))


def fit_toxicity(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                 sample: int = 4000, n_landmarks: int = 64, seed: int = 17) -> ToxicityModel:
    """Fit the classifier on at most about ``sample`` labelled texts of each class.

    The sample is the rows of ``labels`` with the smallest seeded hashes, joined to
    the whole texts. Terms are ranked by how much more often texts of one class
    hold them; three quarters of the landmarks speak for toxic texts, and none is
    nearly equal to another. Null labels and labels without a text are left out.
    With a class missing, the score of every text is the share of toxic labels.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
    sizes = {r["_label"]: r["count"] for r in marked.groupBy("_label").count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in {0: 1, 1: 1, **sizes}.items() for x in (k, min(1.0, sample / n))])
    luck = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    drawn = F.broadcast(marked.where(luck < share[F.col("_label")]))
    rows = materialised(df.select(key, text).join(drawn, key).select("_label", F.col(text).alias("_text")))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch["_label"])
            for i, j in slices(batch["_text"], 4 << 20):
                words, lengths = split_words(batch["_text"].slice(i, j - i))
                coded = words.dictionary_encode()
                term = pa.array([term_of(w) for w in coded.dictionary.to_pylist()], pa.string())
                doc = np.repeat(np.arange(j - i), lengths)
                parts = pa.concat_arrays([pc.utf8_slice_codeunits(term, 0, k) for k in STEMS]).dictionary_encode()
                stem = np.asarray(parts.indices).reshape(len(STEMS), -1)[:, np.asarray(coded.indices)]
                pairs = np.unique(stem * (j - i) + doc)
                stem, doc = np.divmod(pairs, j - i)
                yes, no = (np.bincount(stem, toxic[i:j][doc] == y, minlength=len(parts.dictionary)) for y in (1, 0))
                yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array(yes.astype(np.int64)),
                                                  pa.array(no.astype(np.int64))], names=["term", "yes", "no"])

    n = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("_label").alias("toxic"),
                 F.avg(F.regexp_count("_text", F.lit(WORD))).alias("words")).first()
    toxic, clean = n["toxic"] or 0, n["n"] - (n["toxic"] or 0)
    passage = max(round(n["words"] or 0), 1)
    contrast = F.log((F.col("yes") + 0.5) / (toxic + 1)) - F.log((F.col("no") + 0.5) / (clean + 1))
    typical = (rows.mapInArrow(held, "term string, yes bigint, no bigint").where(F.length("term") >= 4)
               .groupBy("term").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
               .where("yes + no >= 3").withColumn("contrast", contrast * F.sqrt(F.greatest("yes", "no"))))
    terms: list[str] = []
    for order, most in ((F.desc("contrast"), n_landmarks * 3 // 4), (F.asc("contrast"), n_landmarks)):
        for term in [r["term"] for r in typical.orderBy(order, F.desc(F.length("term")), "term").limit(20 * n_landmarks).collect()]:
            if len(terms) == most:
                break
            if not terms or Landmarks(terms).kernel([term]).max() < 0.75 ** POWER:
                terms.append(term)
    landmarks = Landmarks(terms or ["none"])
    if not toxic or not clean:
        part = np.log((toxic + 0.5) / (clean + 0.5))
        return ToxicityModel(landmarks, np.eye(len(landmarks.terms)), np.zeros(len(landmarks.terms) + 1), (0.0, part), passage)
    names = [f"k{i}" for i in range(len(landmarks.terms))]

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["_text"], 4 << 20):
                x = prepared(_reader, tuple(landmarks.terms)).features(batch["_text"].slice(i, j - i), WHOLE)[0]
                yield pa.RecordBatch.from_arrays([batch["_label"].slice(i, j - i), pa.FixedSizeListArray.from_arrays(
                    pa.array(x.ravel()), len(names)).cast(pa.list_(pa.float32()))], names=["label", "x"])

    data = rows.mapInArrow(seen, "label int, x array<float>").toPandas()
    values, vectors = np.linalg.eigh((landmarks.weights.T @ landmarks.weights) ** POWER)
    kept = values > 1e-3
    nystrom = vectors[:, kept] / np.sqrt(values[kept])
    return ToxicityModel(landmarks, nystrom, *fit_machine(np.stack(data["x"]) @ nystrom, data["label"].to_numpy(float)), passage)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to the rows of ``df``, replacing columns so named.

    Whole texts are read. Null and empty texts have no terms, so they get the
    score of a text that resembles no landmark. Repeated rows get equal scores.
    """
    df = df.drop("score", "predicted")
    schema = T.StructType([*df.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    arrow = to_arrow_schema(schema)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [shared.value.score(batch[text].slice(i, j - i)) for i, j in slices(batch[text], 4 << 20)]
            p = np.concatenate([*got, np.empty(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             schema=arrow)

    return df.mapInArrow(score, schema)
