"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. Families are classified
one-vs-rest. Languages within a family are classified one-vs-one, so each SVM weights only the features that
distinguish two closely related languages. The SVMs are trained in parallel in Spark tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from groundsill.functions.batches import numbers
from groundsill.llm.frames import stratified_sample, with_kernel_columns
from groundsill.workspace import materialise, spread

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any unlisted language forms its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "as bn gu hi mr ne pa",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EPOCHS = 30
_TOLERANCE = 0.02

# A positive or negative class with more languages is downsampled to about this many languages' worth of examples.
_LANGUAGES_PER_SIDE = 8

# Assume 95% confidence for an example on the SVM margin.
_LOG_ODDS_AT_MARGIN = 3.0


def gram_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised square roots of the hashed n-gram counts as a sparse (buckets, values) vector.

    Text is lowercased and each run of non-letters is collapsed to one space. The vector is empty
    if the text has no letters.
    """
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.int16), np.zeros(0, np.float32)
    codes = np.where(is_letter, codes, np.uint32(ord(" ")))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
        np.add.at(counts, hashes >> 32 - _FEATURE_BITS, 1)
    buckets = np.flatnonzero(counts > 0)
    counts = counts[buckets]
    return buckets.astype(np.int16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def fit_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights."""
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_duals = duals.copy()
        for index in rng.permutation(len(examples)):
            buckets = examples[index][0].astype(np.intp)
            values = examples[index][1]
            label = labels[index]
            duals[index] = min(
                max(prev_duals[index] + 1 - label * (weights[buckets] @ values), 0),
                cost,
            )
            if delta := duals[index] - prev_duals[index]:
                weights[buckets] += delta * label * values
        if np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    return weights.astype(np.float32)


def _margin_to_confidence(margin: float) -> float:
    return float(0.5 + 0.5 * np.tanh(_LOG_ODDS_AT_MARGIN * margin / 2))


@dataclass(frozen=True)
class OneVersusRest:
    """A one-vs-rest classifier with one column of ``weights`` per class in ``entrants``."""

    entrants: list[str]
    weights: np.ndarray

    def winner(self, buckets: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the largest margin and a confidence based on the gap to the second largest."""
        margins = values @ self.weights.take(buckets, 0)
        best = margins.argmax()
        return self.entrants[best], _margin_to_confidence(
            (margins[best] - np.delete(margins, best).max(initial=-np.inf)) / 2
        )


@dataclass(frozen=True)
class OneVersusOne:
    """A one-vs-one classifier with one column of ``weights`` per pair of ``entrants``, in ``combinations`` order."""

    entrants: list[str]
    weights: np.ndarray

    def winner(self, buckets: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most pairwise votes and a confidence based on its minimum margin.

        Ties are broken by the largest minimum margin.
        """
        margins = {label: [] for label in self.entrants}
        for (first, second), margin in zip(
            combinations(self.entrants, 2), values @ self.weights.take(buckets, 0)
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        min_margins = {
            label: min(class_margins, default=np.inf)
            for label, class_margins in margins.items()
        }
        best = max(
            self.entrants,
            key=lambda label: (sum(m > 0 for m in margins[label]), min_margins[label]),
        )
        return best, _margin_to_confidence(min_margins[best])


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier and one language classifier per family."""

    families: OneVersusRest
    within: dict[str, OneVersusOne]

    def identify(self, text: str | None) -> tuple[str, str, float]:
        """Return the (family, language, confidence) of a single text."""
        buckets, values = gram_features(text)
        if not len(buckets) or not self.within:
            return UNDETERMINED, UNDETERMINED, 0.0
        family, family_confidence = self.families.winner(buckets, values)
        language, language_confidence = self.within[family].winner(buckets, values)
        return family, language, family_confidence * language_confidence

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``family``, ``lang_pred`` and a ``score`` from 0 to 1 based on the full ``text``, without a shuffle.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model is empty.
        Ties are broken alphabetically. Rows are predicted independently. Existing columns with these names are
        replaced, and all others are preserved. A task needs 30 bytes of memory per character of its longest text.
        """

        def kernel(texts: pa.Array) -> dict[str, object]:
            return dict(
                zip(
                    ("family", "lang_pred", "score"),
                    zip(*map(self.identify, texts.to_pylist())),
                )
            )

        return with_kernel_columns(
            documents,
            "text",
            "family string, lang_pred string, score double",
            lambda: kernel,
        )


def _extract_feature_lists(texts: pa.Array) -> dict[str, object]:
    return dict(zip(("buckets", "values"), zip(*map(gram_features, texts.to_pylist()))))


def _fit_binary_classifiers(
    train_df: DataFrame, class_pairs: list[tuple[list[str], list[str]]], cost: float
) -> np.ndarray:
    """Fit an SVM for each (positive languages, negative languages) pair and return one weight column per pair."""

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("digest", "ascending"), ("lang", "ascending")])
        examples = [
            (numbers(b.values), numbers(v.values))
            for b, v in zip(table["buckets"], table["values"])
        ]
        return pa.table(
            {
                "duel": table["duel"][:1],
                "weights": [fit_svm(examples, table["sign"].to_numpy(), cost)],
            }
        )

    label_rows = [
        (classifier_id, lang, label, ceil(len(langs) / _LANGUAGES_PER_SIDE))
        for classifier_id, pair in enumerate(class_pairs)
        for langs, label in zip(pair, (1, -1))
        for lang in langs
    ]
    labels_df = train_df.sparkSession.createDataFrame(
        label_rows, "duel int, lang string, sign int, one_in int"
    )
    partitioned_df = spread(
        train_df.join(broadcast(labels_df), "lang").filter("digest % one_in = 0"),
        "duel",
    )
    fitted = (
        partitioned_df.groupBy("duel")
        .applyInArrow(fit_group, "duel int, weights array<float>")
        .toArrow()
    )
    weights = np.zeros((1 << _FEATURE_BITS, len(class_pairs)), np.float32)
    for classifier_id, classifier_weights in zip(
        fitted["duel"].to_pylist(), fitted["weights"]
    ):
        weights[:, classifier_id] = classifier_weights.values
    return weights


def train_language_model(
    documents: DataFrame,
    max_per_language: int = 1_000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 10.0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling at most ``max_per_language`` distinct texts per language.

    ``families`` maps each family to its space-separated language codes. ``cost`` is the SVM penalty (C)
    for margin violations. Rows with a null language or no letters in their text are ignored.
    """
    sample_df = stratified_sample(
        documents.select("lang", "text"), "lang", "text", max_per_language
    )
    hashed_df = spread(sample_df.withColumn("digest", xxhash64("text")), "digest")
    feature_ddl = "buckets array<smallint>, values array<float>"
    features_df = with_kernel_columns(
        hashed_df, "text", feature_ddl, lambda: _extract_feature_lists
    )
    train_df = materialise(
        features_df.filter("size(buckets) > 0").select(
            "lang", "digest", "buckets", "values"
        )
    )

    family_by_lang = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    langs_by_family: dict[str, list[str]] = {}
    train_langs = [row.lang for row in train_df.select("lang").distinct().collect()]
    for family, lang in sorted(
        (family_by_lang.get(lang, lang), lang) for lang in train_langs
    ):
        langs_by_family.setdefault(family, []).append(lang)

    one_vs_rest = [
        (langs, [lang for lang in train_langs if lang not in langs])
        for langs in langs_by_family.values()
    ]
    pair_groups = [
        one_vs_rest,
        *(
            [([a], [b]) for a, b in combinations(langs, 2)]
            for langs in langs_by_family.values()
        ),
    ]
    weights = _fit_binary_classifiers(
        train_df, [pair for group in pair_groups for pair in group], cost
    )
    family_weights, *lang_weights = map(
        np.ascontiguousarray,
        np.split(
            weights, np.cumsum([len(group) for group in pair_groups])[:-1], axis=1
        ),
    )
    lang_models = {
        family: OneVersusOne(langs, w)
        for (family, langs), w in zip(langs_by_family.items(), lang_weights)
    }
    return LanguageModel(
        OneVersusRest(list(langs_by_family), family_weights), lang_models
    )
