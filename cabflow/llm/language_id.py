"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.sampling import labelled_sample
from cabflow.llm.text import mix, small_batches

ORDER = 5
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_CACHE = 200_000  # words remembered by a worker


def _windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each after ORDER-1 start marks and before an end mark, and the places to predict."""
    text = "".join("\x02" * (ORDER - 1) + w + "\x03" for w in words)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return chars, np.flatnonzero(chars != 2)


def _grams(chars: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Hash of the `order` characters that end at each place."""
    h = np.full(len(ends), order, np.uint64)
    for back in range(order - 1, -1, -1):
        h = h * np.uint64(0x9E3779B97F4A7C15) + chars[ends - back]
    return mix(h)


class Places:
    """Hashes of the n-grams and contexts (by order) at every character of some words, and where each word starts."""

    def __init__(self, words: list[str]):
        chars, ends = _windows(words)
        self.grams = [_grams(chars, ends, k) for k in range(1, ORDER + 1)]
        self.contexts = [_grams(chars, ends - 1, k) for k in range(ORDER)]
        self.starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])[:-1]])


@dataclass
class LanguageModel:
    """Log-probabilities of seen n-grams and log-weights of seen contexts, by order, as sorted hashes with values.

    `limit` is the highest cross-entropy per character that is still taken for
    the language, calibrated on texts held back from the counts.
    """

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    limit: float = np.inf

    def word_costs(self, places: Places) -> np.ndarray:
        """Negative log-probability of each word with its end mark."""
        cost, open_ = np.zeros(len(places.grams[0])), np.arange(len(places.grams[0]))
        for order in range(ORDER, 0, -1):
            found, value = _look_up(self.grams[order - 1], places.grams[order - 1][open_])
            cost[open_[found]] -= value[found]
            open_ = open_[~found]
            if order > 1:
                known, weight = _look_up(self.contexts[order - 1], places.contexts[order - 1][open_])
                cost[open_[known]] -= weight[known]
        cost[open_] -= self.unseen
        return np.add.reduceat(cost, places.starts)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, values = table
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return hashes[at] == keys, values[at]


def fit_language(words: Counter) -> LanguageModel:
    """An interpolated Kneser-Ney model of ORDER characters from the counts of a language's words."""
    chars, ends = _windows(list(words))
    times = np.repeat(list(words.values()), [len(w) + 1 for w in words]).astype(float)
    alphabet = len(np.unique(chars))  # without the start mark, with one for all unseen characters
    keys, first, inverse = np.unique(_grams(chars, ends, ORDER), return_index=True, return_inverse=True)
    levels = [(ORDER, keys, ends[first], np.bincount(inverse, times))]
    for order in range(ORDER - 1, 0, -1):
        # Below the top order an n-gram counts once for each character seen before it.
        longer = levels[-1][2]
        keys, first, inverse = np.unique(_grams(chars, longer, order), return_index=True, return_inverse=True)
        levels.append((order, keys, longer[first], np.bincount(inverse).astype(float)))
    grams, contexts = [], []
    lower_keys, lower = None, None
    for order, keys, places, count in reversed(levels):
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context = _grams(chars, places - 1, order - 1) if order > 1 else np.zeros(len(places), np.uint64)
        heads, inverse = np.unique(context, return_inverse=True)
        total, kinds = np.bincount(inverse, count), np.bincount(inverse)
        weight = discount * kinds / total
        below = 1 / alphabet if lower is None else lower[np.searchsorted(lower_keys, _grams(chars, places, order - 1))]
        probability = (count - discount) / total[inverse] + weight[inverse] * below
        grams.append((keys, np.log(probability)))
        contexts.append((heads, np.log(weight)))
        lower_keys, lower = keys, probability
    return LanguageModel(grams, contexts, float(contexts[0][1][0] - np.log(alphabet)))


def _letters(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none where nothing but numeric signs such as ² is left."""
    words = _LETTERS.findall(text.lower()) if text else []
    return words if any(c.isalpha() for w in words for c in w) else []


def _fit_group(group: pd.DataFrame, margin: float) -> LanguageModel:
    texts = [_letters(t) for t in group.sort_values("text")["text"]]
    held_back = texts[::4] if len(texts) >= 8 else texts
    counted = texts if held_back is texts else [t for k, t in enumerate(texts) if k % 4]
    model = fit_language(Counter(w for t in counted for w in t))
    model.limit = max(model.word_costs(Places(t)).sum() / (sum(map(len, t)) + len(t)) for t in held_back) + margin
    return model


def fit_languages(labelled: DataFrame, per_language: int = 1500, margin: float = 2.0) -> dict[str, LanguageModel]:
    """One model for each lang value of `labelled` (text, lang), from about `per_language` of its texts.

    Every fourth text is held back to calibrate rejection: a text is rejected
    when it costs over `margin` nats a character more than the dearest of them.
    Rows without text, letters or lang teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    sample = labelled_sample(known, "lang", per_language)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": group["lang"][:1], "model": [pickle.dumps(_fit_group(group, margin))]})

    return {r.lang: pickle.loads(r.model) for r in sample.groupBy("lang").applyInPandas(fit, "lang string, model binary").collect()}


class Identifier:
    """Scores texts against all models; remembers the costs of words it has met."""

    def __init__(self, models: dict[str, LanguageModel]):
        self.names = sorted(models)
        self.models = [models[n] for n in self.names]
        self.known: dict[str, int] = {}
        self.costs = np.empty((0, len(models)))

    def _place(self, texts: list[list[str]]) -> None:
        new = list({w for t in texts for w in t if w not in self.known})
        if len(self.known) + len(new) > _CACHE:
            self.known, self.costs = {}, self.costs[:0]
            new = list({w for t in texts for w in t})
        if new:
            places = Places(new)
            costs = np.stack([m.word_costs(places) for m in self.models], axis=1)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.costs = np.concatenate([self.costs, costs])

    def identify(self, texts: list[str | None]) -> list[tuple[str, float, float | None, bool]]:
        """(language, score, cross-entropy, accepted) of each text."""
        words = [_letters(t) for t in texts]
        if not self.models:
            return [(UNKNOWN, 0.0, None, False)] * len(texts)
        self._place(words)
        out = []
        for own in words:
            if not own:
                out.append((UNKNOWN, 0.0, None, False))
                continue
            n = sum(map(len, own)) + len(own)
            entropy = self.costs[np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))].sum(axis=0) / n
            best = int(entropy.argmin())
            # A share of the evidence of one long word keeps scores of long texts apart.
            odds = np.exp(-(entropy - entropy[best]) * min(n, 20))
            accepted = entropy[best] <= self.models[best].limit
            out.append((self.names[best], float(1 / odds.sum()), float(entropy[best]), bool(accepted)))
        return out


def identify_languages(docs: DataFrame, models: dict[str, LanguageModel]) -> DataFrame:
    """`docs` as the struct `row`, with lang_pred, score (0 to 1), cross_entropy and accepted.

    A text gets the language of lowest cross-entropy per character over its
    letters.  It is accepted when that lies within the model's limit.  A text that is
    null or has no letter is `und`, with score 0, and not accepted; so is
    every text where no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Identifier(models))  # each worker keeps its own memory of words
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = list(zip(*shared.value.identify(batch.column("text").to_pylist()))) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(v, k) for v, k in zip(found, (pa.string(), pa.float64(), pa.float64(), pa.bool_())))],
                names=["row", "lang_pred", "score", "cross_entropy", "accepted"])

    kind = rows.select("row").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, kind.add("cross_entropy", "double").add("accepted", "boolean"))
