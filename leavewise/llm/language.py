"""Language identification by words first, character n-grams second.

A known word is scored by its log frequency in each language. An unseen word is
scored by its longest character n-grams that are known, and the shorter ones are
tried only while no longer one is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.common import sample

# The model learns from about this many labelled documents and keeps this many words
# and n-grams, the most frequent ones; it stays a few MB for any corpus.
LABELLED_ROWS = 10_000
WORDS = 50_000
GRAMS = 50_000
LONGEST_GRAM = 4
# A text counts as this many words of evidence at most, so scores stay graded.
EVIDENCE_WORDS = 20
# Words whose scores one worker remembers; then it starts anew.
REMEMBERED_WORDS = 200_000
UNKNOWN = "und"

_WORDS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in a text, lower-cased."""
    found = _WORDS.findall(text.lower()) if text else []
    if all(map(str.isalpha, found)):
        return found
    # Some hold numbers that are neither letters nor digits, such as ² and ½.
    return "".join(c if c.isalpha() else " " for w in found for c in [*w, " "]).split()


@dataclass
class LanguageModel:
    """Log frequencies per language of words and n-grams."""

    languages: list[str]
    words: dict[str, list[float]]
    grams: dict[str, list[float]]
    _seen: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_score(self, word: str) -> list[float]:
        """Score of one lower-case word in each language, and whether it is known (1 or 0).

        It is if the word itself or a run of two or more of its letters is known.
        """
        if word in self.words:
            return [*self.words[word], 1.0]
        framed = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            # The space around a word is no evidence by itself.
            known = [self.grams[g] for i in range(len(framed) - n + 1) if (g := framed[i : i + n]) != " " and g in self.grams]
            if known:
                return [*(sum(scores) / len(known) for scores in zip(*known)), float(n > 1)]
        return [0.0] * (len(self.languages) + 1)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Most likely language, its probability and the share of known words; ``und`` and 0 without letters."""
        found = letter_words(text)
        if not found:
            return UNKNOWN, 0.0, 0.0
        places = [self._seen.get(w, -1) for w in found]
        if -1 in places:
            if len(self._seen) > REMEMBERED_WORDS:
                self._seen.clear()
            new = [w for w in dict.fromkeys(found) if w not in self._seen]
            first = len(self._seen)
            self._seen.update(zip(new, range(first, first + len(new))))
            if self._scores is None or self._scores.shape[0] < len(self._seen):
                grown = np.zeros((2 * len(self._seen), len(self.languages) + 1))
                if self._scores is not None and first:
                    grown[:first] = self._scores[:first]
                self._scores = grown
            self._scores[first : first + len(new)] = [self.word_score(w) for w in new]
            places = [self._seen[w] for w in found]
        *shares, known = self._scores[places].mean(axis=0)
        total = np.array(shares) * min(len(found), EVIDENCE_WORDS)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum()), float(known)


def _log_shares(counts: DataFrame, key: str, most: int | None, languages: list[str]) -> dict[str, list[float]]:
    """Smoothed log frequency per language of the ``most`` most frequent keys (None: of all)."""
    columns = [F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0)) for language in languages]
    table = counts.groupBy(key).agg(*(c.alias(f"n{i}") for i, c in enumerate(columns)), F.sum("n").alias("n"))
    rows = (table if most is None else table.orderBy(F.desc("n"), key).limit(most)).collect()
    if not rows:
        return {}
    n = np.array([[r[f"n{i}"] for i in range(len(languages))] for r in rows], float) + 0.5
    return dict(zip([r[key] for r in rows], np.log(n / n.sum(axis=0)).tolist()))


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = LABELLED_ROWS, most_words: int | None = WORDS, most_grams: int | None = GRAMS) -> LanguageModel:
    """Learns from about ``rows`` rows that have a text and a language.

    The model keeps the ``most_words`` and ``most_grams`` most frequent words and
    n-grams of these rows; None keeps all. It is held by the driver and by every task.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    known = sample(known, ["text", "lang"], rows)
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    words = known.select("lang", found.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    languages = [r["lang"] for r in words.select("lang").distinct().orderBy("lang").collect()]
    framed = F.concat(F.lit(" "), "word", F.lit(" "))
    starts = lambda n: F.when(F.length("word") + 3 > n, F.sequence(F.lit(1), F.length("word") + 3 - n)).otherwise(F.array().cast("array<int>"))
    grams = F.explode(F.flatten(F.array(*(F.transform(starts(n), lambda i, n=n: F.substring(framed, i, F.lit(n))) for n in range(1, LONGEST_GRAM + 1)))))
    counted = words.select("lang", "n", grams.alias("gram"))
    model = LanguageModel(languages, _log_shares(words, "word", most_words, languages), _log_shares(counted, "gram", most_grams, languages))
    words.unpersist()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``known_share`` (0 to 1) to every row, from its whole text.

    ``known_share`` is the share of words that are known, whole or in parts: near 0 for
    a text in a script that was not learned, which still gets some learned language. Null texts and texts without a letter get ``und`` and 0, and so does every text
    if the model has no language. Rows, their order of columns and repeats are kept;
    columns of the same names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known_share double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = sent.value
        for texts in batches:
            yield pd.DataFrame([own.predict(t) if own.languages else (UNKNOWN, 0.0, 0.0) for t in texts], columns=["lang_pred", "score", "known_share"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "known_share")]
    # Otherwise Spark would predict again for a later filter, in a second Python worker.
    once = predict.asNondeterministic()
    judged = docs.select(*(F.col(f"`{c}`") for c in rest), once(F.col(text)).alias("_judged"))
    return judged.select(*(F.col(f"`{c}`") for c in rest), "_judged.*")
