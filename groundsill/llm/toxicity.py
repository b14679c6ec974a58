"""Toxicity classification by multiple-instance learning: train on document labels, locate toxic sentences.

Each document is a bag of sentences. A sentence's toxicity probability is a logistic function of the
cue words it contains, and the document is toxic if any of its sentences is (noisy-OR):

    P(toxic) = 1 - (1 - leak) * product over the sentences of (1 - P(sentence is toxic))

The leak term accounts for labels that no sentence explains. A sentence without cues is never toxic, so
length alone can't make a text toxic. Training maximises the likelihood of the document labels.
"""

import pickle
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    size,
    split,
    when,
    xxhash64,
)

from groundsill.functions.batches import (
    mark_run_starts,
    list_lengths,
    build_list_array,
    numbers,
    repeat_group_indices,
    build_struct_array,
)
from groundsill.llm.frames import (
    stratified_sample,
    iter_chunk_slices,
    with_kernel_columns,
)
from groundsill.llm.texts import Words, bytes_isin
from groundsill.skew import deduplicate
from groundsill.workspace import materialise

THRESHOLD = 0.5

# Sentence terminators and word separators, both ASCII and non-ASCII.
_SENTENCE_TERMINATORS = b".!?\n"
_UNICODE_TERMINATOR_PATTERN = "[…。！？؟।\u2028\u2029]"
_WORD_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_UNICODE_SEPARATOR_PATTERN = r"[^\pL\pM\pN\x00-\x7f]"

# A sentence's baseline log-odds, before cue weights are added.
_BIAS = -9.0

# A cue must pass a G-test at p = 0.0001. The threshold is strict because so many words are tested.
_MIN_G_STATISTIC = 15.1

# Examples are near-duplicates if they share two adjacent values among this many smallest word-trigram hashes.
_SKETCH_SIZE = 8

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.25

_SCORE_SCHEMA = (
    "score double, offending array<struct<start:bigint, end:bigint, score:double>>"
)

# Maps the parameters (cue weights, then the leak's log-odds) to the gradient of the negative log-likelihood.
GradientFn = Callable[[np.ndarray], np.ndarray]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _round_for_exact_sum(terms: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-30, so that sums up to eight million are exact and order-independent."""
    return np.rint(terms * 2.0**30) / 2.0**30


class Sentences:
    """A batch of texts tokenised into lower-case words, each with a batch-wide sentence index."""

    def __init__(self, texts: pa.Array):
        # Every step replaces characters one for one, so offsets remain valid for the original texts.
        normalised = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, _UNICODE_TERMINATOR_PATTERN, "."),
            _UNICODE_SEPARATOR_PATTERN,
            " ",
        )
        self.words = Words(pc.utf8_lower(normalised), _WORD_SEPARATORS)
        terminator_offsets = np.flatnonzero(
            bytes_isin(self.words.data, _SENTENCE_TERMINATORS)
        )
        is_sentence_start = np.append(mark_run_starts(self.words.owner), True)
        is_sentence_start[np.searchsorted(self.words.starts, terminator_offsets)] = True
        self.bounds = np.flatnonzero(is_sentence_start)
        self.of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.owner = self.words.owner[self.bounds[:-1]]

    def cues(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, ``vocabulary`` index) pairs of matching words, sorted by sentence."""
        cue_idx = numbers(pc.index_in(self.words.strings(), vocabulary).fill_null(-1))
        pairs = np.sort(self.of_word[cue_idx >= 0] << 32 | cue_idx[cue_idx >= 0])
        return np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with a log-odds weight per cue word. ``leak`` is the score of a text without cues."""

    weights: dict[str, float]
    leak: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, ``predicted`` and ``offending`` columns for each full ``text``, without a shuffle.

        ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least 0.5.
        ``offending`` lists the sentences scoring at least 0.5, or the top-scoring ones if a toxic text has
        none, as zero-based code point ranges with their scores. Null and empty texts score ``leak``.
        Rows are scored independently. Existing columns are preserved unless they have one of these names.
        """
        vocabulary = pa.array(list(self.weights), pa.large_string())
        weights = np.array(list(self.weights.values()), float)
        leak = self.leak

        def score_batch(texts: pa.Array) -> dict[str, object]:
            sentences = Sentences(texts)
            sentence_idx, cue_idx = sentences.cues(vocabulary)
            cue_sentences, instance_idx = np.unique(sentence_idx, return_inverse=True)
            log_odds = _BIAS + np.bincount(instance_idx, weights[cue_idx])
            doc_idx = sentences.owner[cue_sentences]
            doc_scores = 1 - (1 - leak) * np.exp(
                -np.bincount(doc_idx, np.logaddexp(0, log_odds), len(texts))
            )
            sentence_scores = _sigmoid(log_odds)
            max_scores = np.zeros(len(texts))
            np.maximum.at(max_scores, doc_idx, sentence_scores)
            is_offending = (doc_scores >= THRESHOLD)[doc_idx] & (
                sentence_scores >= np.minimum(max_scores, THRESHOLD)[doc_idx]
            )
            start, end = sentences.words.spans(
                sentences.bounds[cue_sentences[is_offending]],
                sentences.bounds[cue_sentences[is_offending] + 1] - 1,
            )
            offending = build_struct_array(
                start=start, end=end, score=sentence_scores[is_offending]
            )
            return {
                "score": doc_scores,
                "offending": build_list_array(
                    offending, doc_idx[is_offending], len(texts)
                ),
            }

        scored = with_kernel_columns(
            documents, "text", _SCORE_SCHEMA, lambda: score_batch
        )
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples with the same label, so that their rare words aren't mistaken for cues."""
    trigram_hashes_sql = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"
    pair_hashes_sql = f"transform(slice(sketch, 1, {_SKETCH_SIZE - 1}), (least, i) -> xxhash64(least, get(sketch, i + 1)))"
    min_doc_ids = (
        examples.select(
            "doc_id", "toxic", split(coalesce("text", lit("")), r"\s+").alias("words")
        )
        .selectExpr(
            "doc_id",
            "toxic",
            f"array_distinct(sort_array({trigram_hashes_sql})) AS sketch",
        )
        .selectExpr("doc_id", "toxic", f"explode({pair_hashes_sql}) AS pair")
        .selectExpr("doc_id", "min(doc_id) OVER (PARTITION BY pair, toxic) AS first")
    )
    duplicate_ids = materialise(
        min_doc_ids.filter("first < doc_id").select("doc_id").distinct()
    )
    return examples.join(broadcast(duplicate_ids), "doc_id", "anti")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            words = Sentences(batch["text"][chunk_slice]).words
            encoded = words.strings().dictionary_encode()
            pairs = np.sort(words.owner << 32 | numbers(encoded.indices))
            doc_idx, word_idx = np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)
            is_toxic, vocab_size = numbers(batch["toxic"][chunk_slice])[doc_idx], len(
                encoded.dictionary
            )
            counts = [
                np.bincount(indices, minlength=vocab_size)
                for indices in (word_idx[is_toxic], word_idx[~is_toxic])
            ]
            yield pa.record_batch(
                [encoded.dictionary.cast(pa.string()), *counts],
                ["word", "toxic", "clean"],
            )


def _select_candidate_cues(sample: DataFrame, n_toxic: int, n_clean: int) -> pa.Table:
    """Return all words that occur significantly more often in toxic documents.

    ``evidence`` is the word's G statistic, and ``odds`` is the odds that the word alone makes a document toxic.
    """

    def log_likelihood_sql(toxic: str, clean: str) -> str:
        """Build SQL for the log-likelihood of the given label counts at their observed rate."""
        return " + ".join(
            f"if({n} > 0, ({n}) * ln(({n}) / ({toxic} + {clean})), 0)"
            for n in (toxic, clean)
        )

    split_log_likelihood = f"{log_likelihood_sql('toxic', 'clean')} + {log_likelihood_sql(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
    return (
        sample.mapInArrow(_count_words, "word string, toxic bigint, clean bigint")
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean")))
        .withColumn(
            "odds", expr(f"(toxic - clean * {n_toxic} / {n_clean}) / (clean + 1)")
        )
        .filter("toxic > 1 AND odds > 0")
        .selectExpr(
            "word",
            "odds",
            f"2 * ({split_log_likelihood} - ({log_likelihood_sql(str(n_toxic), str(n_clean))})) AS evidence",
        )
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .toArrow()
        .sort_by([("evidence", "descending"), ("word", "ascending")])
    )


class Bags(NamedTuple):
    """Labelled documents as bags of sentences. ``instance`` and ``cue`` hold the sorted (sentence, cue) pairs.

    ``owner`` maps each sentence with cues to its bag. ``toxic`` and ``mass`` are each bag's label and sample weight.
    """

    instance: np.ndarray
    cue: np.ndarray
    owner: np.ndarray
    toxic: np.ndarray
    mass: np.ndarray

    @classmethod
    def of(cls, placed: pa.Table) -> "Bags":
        """Build bags from rows of ``digest``, ``toxic``, ``mass`` and ``places`` (cue occurrences), in any order."""
        placed = placed.sort_by("toxic").sort_by("digest")
        occurrences = placed["places"].combine_chunks()
        bag_idx, (sentence_idx, cue_idx) = repeat_group_indices(
            list_lengths(occurrences)
        ), map(numbers, occurrences.flatten().flatten())
        is_instance_start = mark_run_starts(bag_idx, sentence_idx)
        instance_idx = np.cumsum(is_instance_start, dtype=np.int32) - 1
        return cls(
            instance_idx,
            cue_idx,
            bag_idx[is_instance_start],
            placed["toxic"].to_numpy(),
            placed["mass"].to_numpy(),
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return these bags' contribution to the gradient, which is a sum over all bags."""
        instance_idx, cue_idx, bag_idx, is_toxic, sample_weights = self
        log_odds = _BIAS + np.bincount(instance_idx, parameters[cue_idx])
        hazard = np.logaddexp(0, parameters[-1]) + np.bincount(
            bag_idx, np.logaddexp(0, log_odds), len(is_toxic)
        )
        hazard_grad = sample_weights * (1 + is_toxic / np.expm1(-hazard))
        cue_grad = np.bincount(
            cue_idx,
            _round_for_exact_sum(hazard_grad[bag_idx] * _sigmoid(log_odds))[
                instance_idx
            ],
            len(parameters) - 1,
        )
        return np.append(
            cue_grad, _round_for_exact_sum(hazard_grad * _sigmoid(parameters[-1])).sum()
        )


def _serialise_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield pa.record_batch(
            {"bags": [pickle.dumps(tuple(Bags.of(pa.Table.from_batches(buffered))))]}
        )


@contextmanager
def _open_gradient_fn(placed: DataFrame, places_per_block: int) -> Iterator[GradientFn]:
    """Yield a gradient function over all materialised documents.

    A single block is collected to the driver; multiple blocks are cached on the executors.
    """
    n_blocks = 1 + placed.agg(F.sum(size("places"))).first()[0] // places_per_block
    if n_blocks == 1:
        yield Bags.of(placed.toArrow()).gradient
        return
    pickled = placed.repartition(n_blocks, "digest").mapInArrow(
        _serialise_bags, "bags binary"
    )
    blocks = pickled.rdd.coalesce(placed.sparkSession.sparkContext.defaultParallelism)
    blocks = blocks.map(lambda row: pickle.loads(row.bags)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield lambda parameters: blocks.map(
            lambda arrays: Bags(*arrays).gradient(parameters)
        ).sum()
    finally:
        blocks.unpersist()


def fit_noisy_or(
    gradient_fn: GradientFn, initial_weights: np.ndarray, l1_penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the non-negative cue weights and the leak probability with the Adam optimiser.

    ``l1_penalty`` is the regularisation strength for each cue weight.
    """
    # The last parameter is the log-odds of the leak.
    parameters = np.append(initial_weights, -3.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(parameters) + np.append(l1_penalty, 0)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        parameters -= (
            _LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS) * direction
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(_sigmoid(parameters[-1]))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 20_000,
    l1_penalty: float = 0.5,
    places_per_block: int = 2_000_000,
) -> ToxicityModel:
    """Train on the ``text`` of the ``documents`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a stratified sample of at most ``max_per_label`` documents per label, reweighted to the
    true class proportions. Spark counts their words, and every word that passes the G-test is a candidate.
    ``l1_penalty`` applies in full to the least significant candidate and shrinks with the probability that
    a candidate is spurious, so a well-supported cue is kept even if other cues explain all its documents.

    Cue occurrences are stored in blocks of whole documents, up to about ``places_per_block`` occurrences each.
    With several blocks, each training step is a Spark job that sums their gradients; the result is identical.

    Null labels and ids are ignored. A document with conflicting labels is treated as toxic. Examples are
    deduplicated by id and by identical or near-identical text. Unless both classes are present, the model
    has no cues and scores every text 0, or 1 if all examples are toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(boolean(toxic)) AS toxic")
    )
    sampled_labels = broadcast(
        stratified_sample(doc_labels, "toxic", "doc_id", max_per_label)
    )
    joined = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    labelled = joined.withColumns(
        {"text": make_valid_utf8("text"), "digest": xxhash64("text")}
    )
    sample = _deduplicate_examples(
        materialise(deduplicate(labelled, ["doc_id"], first_by=["digest"]))
    )
    class_counts = {
        row.toxic: row
        for row in sample.groupBy("toxic", "population").count().collect()
    }
    if len(class_counts) < 2:
        return ToxicityModel({}, leak=float(True in class_counts))
    cues = _select_candidate_cues(
        sample, class_counts[True]["count"], class_counts[False]["count"]
    )
    vocabulary = pa.array(cues["word"].to_pylist(), pa.large_string())

    def locate_cues(texts: pa.Array) -> dict[str, object]:
        sentences = Sentences(texts)
        sentence_idx, cue_idx = sentences.cues(vocabulary)
        return {
            "places": build_list_array(
                build_struct_array(sentence=sentence_idx, cue=cue_idx),
                sentences.owner[sentence_idx],
                len(texts),
            )
        }

    features = with_kernel_columns(
        sample,
        "text",
        "places array<struct<sentence:int, cue:int>>",
        lambda: locate_cues,
    )
    class_weights = {
        label: row.population / row["count"] for label, row in class_counts.items()
    }
    sample_weight = when(col("toxic"), class_weights[True]).otherwise(
        class_weights[False]
    ) / min(class_weights.values())
    features = materialise(
        features.select("digest", "toxic", sample_weight.alias("mass"), "places")
    )
    penalty_scale = np.exp((_MIN_G_STATISTIC - cues["evidence"].to_numpy()) / 2)
    with _open_gradient_fn(features, places_per_block) as gradient_fn:
        weights, leak = fit_noisy_or(
            gradient_fn,
            np.log(cues["odds"].to_numpy()) - _BIAS,
            l1_penalty * penalty_scale,
        )
    return ToxicityModel(
        {
            word: w
            for word, w in zip(vocabulary.to_pylist(), weights.tolist())
            if w >= 1
        },
        leak,
    )
