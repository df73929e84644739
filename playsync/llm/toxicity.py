"""Toxicity scores from a weighted lexicon.

Texts are folded first: compatibility forms and look-alike letters become plain
ones, digits and signs that stand for letters become those letters, and what
separates words becomes a space.  An Aho-Corasick automaton then finds every
lexicon entry in one pass.  Entries inside an exception phrase do not count.  The
weights found are set against the text's length.

The lexicon is learned from labelled texts: whole words and beginnings of words,
chosen one after another by how many toxic texts without an entry so far they
explain and how few clean texts hold them.  That keeps words that merely occur
in a much copied toxic text out of the lexicon.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TRAINING_ROWS = 10_000
MIN_SUPPORT = 5
MIN_PURITY = 0.9
COMMON_SHARE = 0.05
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "sore loser", "loser bracket", "pond scum")

# Cyrillic and Greek letters that look like Latin ones, each with its Latin letter.
LOOKS = {"а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
         "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "х": "x",
         "α": "a", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
# Digits and signs written for letters.
STANDS_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
INVISIBLE = "­​‌‍⁠﻿"


class _Fold(dict):
    """A translation table that decides each new character once."""

    def __missing__(self, code: int) -> int | str | None:
        char = chr(code)
        if char in INVISIBLE:
            new = None
        elif char in LOOKS or char in STANDS_FOR:
            new = LOOKS.get(char) or STANDS_FOR[char]
        else:
            new = code if char.isalnum() or unicodedata.combining(char) else " "
        self[code] = new
        return new


_FOLD = _Fold()


def fold(text: str) -> str:
    """``text`` as the lexicon sees it: one space around and between words."""
    return f" {' '.join(unicodedata.normalize('NFKC', text).lower().translate(_FOLD).split())} "


def _terms(words: Iterable[str]) -> set[str]:
    """Entries that would match these words: beginnings of four to six letters, and whole words."""
    out = set()
    for word in words:
        if 4 <= len(word) <= 24:
            out.add(f" {word} ")
            out.update(f" {word[:n]}" for n in (4, 5, 6) if len(word) > n)
    return out


def learn_lexicon(texts: Iterable[tuple[str, int]], min_support: int = MIN_SUPPORT,
                  min_purity: float = MIN_PURITY) -> dict[str, float]:
    """Entries and their weights (log odds) from ``(text, toxic)`` rows; repeated texts count once."""
    labels = {}
    for text, label in texts:
        labels.setdefault(fold(text or ""), label)
    toxic = [set(folded.split()) for folded, label in labels.items() if label]
    clean = [folded for folded, label in labels.items() if not label]
    support = Counter(t for words in toxic for t in _terms(words))
    support = {t: n for t, n in support.items() if n >= min_support}
    spread = Counter(t for folded in clean for t in _terms(set(folded.split())) if t in support)
    support = {t: n for t, n in support.items() if n >= min_purity * (n + spread[t])}
    held = defaultdict(set)
    for number, words in enumerate(toxic):
        for term in _terms(words):
            if term in support:
                held[term].add(number)
    prior = math.log((len(toxic) + 1) / (len(clean) + 1))
    weight = {t: math.log((n + 0.5) / (spread[t] + 0.5)) - prior for t, n in support.items()}
    lexicon = {}
    while held:
        gain, _, best = max((len(docs) - spread[t], len(t), t) for t, docs in held.items())
        if gain < min_support:
            break
        lexicon[best] = weight[best]
        docs = held.pop(best)
        held = {t: left for t, d in held.items() if len(left := d - docs) >= min_support}
    # Entries that usually stand beside chosen ones explain little more, yet matter where they stand alone.
    common = max(4 * min_support, COMMON_SHARE * len(toxic))
    lexicon |= {t: weight[t] for t, n in support.items() if n >= common and not spread[t] and t[-1] == " "}
    return lexicon


@F.pandas_udf(StringType())
def vocabulary(texts: pd.Series) -> pd.Series:
    """Each text's distinct words as the lexicon sees them; all that learning needs, however long the text."""
    return texts.map(lambda t: " ".join(sorted(set(fold(t).split()))))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic") -> list[tuple[str, int]]:
    """The vocabulary and label of about ``rows`` labelled texts, chosen by a hash of their id.

    The chosen labels are few by construction, so they are broadcast and the
    texts need no shuffle.  All partitions are read side by side.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    share = max(1.0, labels.count() / rows)
    chosen = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 / share)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = found.select(vocabulary(F.coalesce("text", F.lit(""))).alias("words"), "label").toArrow()
    return list(zip(found.column("words").to_pylist(), found.column("label").to_pylist()))


def score_text(folded: str, automaton) -> float:
    """0 to 1: one less the chance that all entries found are harmless.

    Long texts need more: the weights are divided by a factor that grows with
    the logarithm of the number of words.
    """
    total, blocked, hits = 0.0, [], []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            blocked.append((end + 1 - length, end + 1))
        else:
            hits.append((end + 1 - length, end + 1, weight))
    for start, end, weight in hits:
        if not any(a <= start and end <= b for a, b in blocked):
            total += weight
    if not total:
        return 0.0
    words = folded.count(" ") - 1
    return 1.0 - math.exp(-total / (1 + math.log10(1 + words / 1000)))


def build_automaton(lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in exceptions:
        folded = fold(phrase)
        automaton.add_word(folded, (len(folded), None))
    for term, weight in lexicon.items():
        automaton.add_word(term, (len(term), weight))
    automaton.add_word("\n", (1, 0.0))  # never in a folded text; an automaton may not be empty
    automaton.make_automaton()
    return automaton


def with_toxicity(docs: DataFrame, lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS,
                  text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``score_col``, a double from 0 to 1.

    Only the text counts.  Null and empty texts score 0; repeated rows score
    alike; all other columns are passed on, and one named ``score_col`` is
    replaced.
    """
    words, phrases = dict(lexicon), tuple(exceptions)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton(words, phrases)
        for texts in batches:
            yield texts.map(lambda t: score_text(fold(t), automaton) if t else 0.0)

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
