"""Toxicity of whole texts with words restored from obfuscated spellings.

Insults hide behind digits and symbols (1d10t), gaps (i d i o t) and repeated letters (idiooot). Such
pieces become a lattice of possible letters, and a Viterbi search under a character language model picks
the likeliest words; a gap in it is either nothing or a word break. The language model counts four-letter sequences over the whole corpus. Words of the
restored text are then weighed by how much more often they occur in texts labelled toxic.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import slices, split_words
from tablesmith.session import cut_lineage

#: Letters for which a digit or symbol may stand.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
#: Log-probabilities of the channel: a lookalike, a symbol put in between, a letter repeated, a gap within a word.
SWAPPED, INSERTED, REPEATED, GAPPED = -1.0, -2.5, -0.7, -1.0
#: A gap is nothing or a word break.
GAPS = [("", GAPPED), (" ", 0.0)]
SIZE = 27  # a to z after the word boundary
#: Labelled rows from which the word weights are learned; beyond it the rows with the lowest hashes count.
TRAINING_ROWS = 20_000
LETTERS = re.compile(r"[^\W\d_]+")
#: Letters, digits and the symbols that may stand for letters.
PIECE = re.compile(r"[\w@$!|+(€£*]+")
TRIPLED = re.compile(r"([^\W\d_])\1\1")
#: What may part the letters of one word, and single letters parted by it.
GAP = r"[ .\-]{1,2}"
SPACED = re.compile(rf"(?<![\w@$])[\w@$!](?:{GAP}[\w@$!]){{2,}}(?![\w@$])")
#: Restored spellings that one Python worker remembers.
REMEMBERED = 100_000


@dataclass
class ToxicityModel:
    language: np.ndarray  # log-probability of a letter after the three before it
    weights: dict[str, float]  # log-odds of words that mark toxic texts
    base: float  # log-odds of a text without any of them


def plain_letters(word: str) -> str:
    """The word in lower case without accents."""
    return "".join(c for c in unicodedata.normalize("NFKD", word.lower()) if not unicodedata.combining(c))


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SIZE**4, np.int64)
    for batch in batches:
        for piece in slices(batch, "text", 8 << 20):
            _, codes, words = split_words(pc.ascii_lower(piece.column("text")))
            if not len(words):
                continue
            often = np.bincount(codes, minlength=len(words))
            text = np.frombuffer(("   " + "   ".join(words)).encode("latin-1", "replace"), np.uint8)
            letter = np.where((text >= 97) & (text <= 122), text - 96, 0).astype(np.int64)
            owner = np.cumsum(np.r_[0, (text[1:] == 32) & (text[:-1] != 32)])
            gram = ((letter[:-3] * SIZE + letter[1:-2]) * SIZE + letter[2:-1]) * SIZE + letter[3:]
            keep = (text[3:] != 32) | (text[2:-1] != 32)
            total += np.bincount(gram[keep], often[np.minimum(owner[2:-1], len(words) - 1)][keep], minlength=SIZE**4).astype(np.int64)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Four-letter language model of all texts, interpolated with shorter sequences; 27^4 numbers at any corpus size."""
    sums = docs.where("text is not null").select("text").mapInArrow(_count_letters, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SIZE**4)
    counts[sums["gram"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    counts = counts.reshape(SIZE, SIZE, SIZE, SIZE)
    prob = (counts.sum((0, 1, 2)) + 1) / (counts.sum() + SIZE)
    for axes in ((0, 1), (0,), ()):
        longer = counts.sum(axes) if axes else counts
        prob = (longer + 5 * prob) / (longer.sum(-1, keepdims=True) + 5)
    return np.log(prob).astype(np.float32)


def lattice(piece: str, gaps: list[tuple[str, float]] = GAPS) -> list[list[tuple[str, float]]]:
    """For each run of equal characters, the letters it may stand for with the channel's log-probability, and for each gap ``gaps``."""
    out = []
    for run in re.finditer(r"[ .\-]+|(.)\1*", plain_letters(piece), re.S):
        char, length = run[1], len(run[0])
        if char is None:
            out.append(gaps)
        elif "a" <= char <= "z":
            once = REPEATED * (length > 1)
            out.append([(char, once if length > 2 else once - 1), (char * 2, 0.0 if length == 2 else once)] if length > 1 else [(char, 0.0)])
        elif char in LOOKALIKES:
            out.append([(c, SWAPPED) for c in LOOKALIKES[char]] + [(c * 2, SWAPPED) for c in LOOKALIKES[char] if length == 2] + [("", INSERTED)])
    return out


def restore(piece: str, language: np.ndarray, gaps: list[tuple[str, float]] = GAPS) -> tuple[str, float]:
    """The likeliest words behind an obfuscated piece and their log-probability: Viterbi search whose states are the last three letters."""
    states: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
    for options in [*lattice(piece, gaps), [(" ", 0.0)]]:
        after: dict[tuple[int, int, int], tuple[float, tuple]] = {}
        for state, (score, path) in states.items():
            for letters, cost in options:
                now, value = state, score + cost
                for c in letters:
                    code = 0 if c == " " else ord(c) - 96
                    value += float(language[now[0], now[1], now[2], code])
                    now = (now[1], now[2], code) if code else (0, 0, 0)
                if now not in after or value > after[now][0]:
                    after[now] = (value, (path, letters))
        states = after
    (score, path), parts = max(states.values(), key=lambda x: x[0]), []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(reversed(parts)).strip(), score


def _readings(piece: str, language: np.ndarray, known: dict[str, tuple[str, ...]]) -> tuple[str, ...]:
    """The words written in a piece, then those behind it if its spelling may hide any."""
    if piece not in known:
        if len(known) >= REMEMBERED:
            known.clear()
        words = LETTERS.findall(piece)
        if words and (words[0] != piece or TRIPLED.search(piece)):
            words += restore(piece, language)[0].split()
        known[piece] = tuple(words)
    return known[piece]


class PartedWords:
    """Finds neighbouring pieces of a text that can make up one of the given words together."""

    def __init__(self, words: Iterable[str] = ()):
        self.words = set(words)
        self.begun = {word[:k] for word in self.words for k in range(len(word) + 1)}
        self.opens: dict[str, bool] = {}

    def continued(self, begun: set[str], piece: str) -> set[str]:
        """What the beginnings become with any reading of the piece, if that begins a word or is one."""
        found = {start + piece for start in begun} & self.begun
        if not LETTERS.fullmatch(piece) or TRIPLED.search(piece):
            for options in lattice(piece):
                begun = {start + letters for start in begun for letters, _ in options} & self.begun
            found |= begun
        return found - {""}

    def can_open(self, piece: str) -> bool:
        if piece not in self.opens:
            if len(self.opens) >= REMEMBERED:
                self.opens.clear()
            self.opens[piece] = bool(self.continued({""}, piece))
        return self.opens[piece]

    def find(self, pieces: list[str], readings: dict[str, tuple[str, ...]]) -> set[tuple[str, ...]]:
        """Runs of two and more pieces; ``readings`` has each piece, a plain word with itself only."""
        first = self.begun & readings.keys() | {piece for piece, own in readings.items() if own != (piece,) and self.can_open(piece)} if self.words else ()
        found = set()
        for at in [k for k, piece in enumerate(pieces) if piece in first] if first else ():
            begun, end = self.continued({""}, pieces[at]), at + 1
            while begun and end < len(pieces):
                begun, end = self.continued(begun, pieces[end]), end + 1
                if not begun.isdisjoint(self.words):
                    found.add(tuple(pieces[at:end]))
        return found


def restored_words(text: str, language: np.ndarray, known: dict[str, tuple[str, ...]], parted: PartedWords | None = None) -> set[str]:
    """Distinct words of a text in lower case, with those behind obfuscated spellings.

    Pieces that make up one of the ``parted`` words (id iot) count as that word if it is likelier than the pieces as
    words of their own.
    """
    text = text.lower().replace("_", " ")
    pieces = PIECE.findall(text)
    readings = {piece: _readings(piece, language, known) for piece in set(pieces)}
    words = set(chain.from_iterable(readings.values()))
    for run in SPACED.finditer(text):  # one word, or as many as the search finds
        words.update(_readings(re.sub(GAP, "", run[0]), language, known), _readings(run[0], language, known))
    for parts in parted.find(pieces, readings) if parted else ():
        run = re.search(rf"(?<![\w@$]){GAP.join(map(re.escape, parts))}(?![\w@$])", text)
        if run:
            (joined, one), (_, several) = (restore(run[0], language, [gap]) for gap in GAPS)
            words.update([joined] if one > several else [])
    return words


def _words_by_label(language):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            words, toxic = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                own = restored_words(text or "", language.value, known) | {""}  # the empty word counts texts
                words += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32())], ["word", "toxic"])

    return count


def fit_toxicity(docs: DataFrame, labels: DataFrame, least_odds: float = 1.5) -> ToxicityModel:
    """Learn the language model from all ``docs(doc_id, text)`` and word weights from those with a label.

    ``labels`` has doc_id and toxic (0 or 1). A word counts, however rare it is, if its log-odds are above
    ``least_odds`` with 97.5% confidence. Copies of a text count once, so that their words do not add up to a toxic score.
    """
    session = docs.sparkSession
    language = letter_model(docs)
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = cut_lineage(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    counted = training.mapInArrow(_words_by_label(session.sparkContext.broadcast(language)), "word string, toxic int")
    counted = cut_lineage(counted.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    texts = counted.where("word = ''").first()
    if texts is None or not texts["bad"]:
        return ToxicityModel(language, {}, -10.0)
    bad, good = texts["bad"], texts["n"] - texts["bad"]
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (good + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("n") - F.col("bad") + 0.5))
    marked = counted.where((F.col("word") != "") & (odds - 1.96 * error >= least_odds))
    weights = {r["word"]: r["odds"] for r in marked.select("word", odds.alias("odds")).collect()}
    return ToxicityModel(language, weights, min(log((bad + 0.5) / (good + 0.5)), -2.0))


def _scorer(broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language, weights, base = broadcast.value
        parted, known = PartedWords(weights), {}
        for batch in batches:
            odds = [base + sum(weights[w] for w in restored_words(t.as_py() or "", language, known, parted) & parted.words) for t in batch.column("text")]
            scores = pa.array([1 / (1 + exp(-max(min(x, 50.0), -50.0))) for x in odds])
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), scores], [*names, "toxicity"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` from 0 to 1; the text only if ``keep_text`` is set.

    NULL and empty texts get the score of a text without marked words. An existing column toxicity is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "toxicity")]
    rows = docs.select(*kept, *([F.col("text").alias("_whole_text")] if keep_text else []), "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    shared = docs.sparkSession.sparkContext.broadcast((model.language, model.weights, model.base))
    scored = rows.mapInArrow(_scorer(shared), (schema + ", " if schema else "") + "toxicity double")
    return scored.withColumnRenamed("_whole_text", "text").select(*(c for c in docs.columns if c != "toxicity"), "toxicity") if keep_text else scored
