"""Document quality classification using gradient-boosted trees over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.boosting import (
    BoostingConfig,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from feedgauge.llm.selection import select_k_smallest, hash_uniform
from feedgauge.llm.texts import Words, iter_batch_slices, utf8_bytes
from feedgauge.operators.skew import broadcast_if_small
from feedgauge.workspace import drop_materialized, materialize, replace_materialized

QUALITY_THRESHOLD = 0.7
MAX_EXAMPLES = 50_000

# Character classes whose proportions are used as features, identified by the first byte of their UTF-8 encoding.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "other_punctuation": b"\"'()-:;",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics with one finite value per text. Null texts are treated as empty and yield all zeros."""
    return {
        **_compute_character_statistics(texts),
        **_compute_word_statistics(texts),
        **_compute_line_statistics(texts),
    }


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    char_counts = byte_counts[:, :0x80].sum(axis=1) + byte_counts[:, 0xC0:].sum(axis=1)
    byte_ratios = byte_counts / np.maximum(char_counts, 1)[:, None]
    class_ratios = {
        name: byte_ratios[:, list(class_bytes)].sum(axis=1)
        for name, class_bytes in _CHARACTER_CLASSES.items()
    }
    return {"characters": char_counts, **class_ratios}


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    doc_indices, term_ids, term_counts = words.term_counts()
    word_counts = np.bincount(words.owners, minlength=len(texts))

    def normalise_by_word_count(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(word_counts, 1)

    def mean(term_values: pa.Array) -> np.ndarray:
        return normalise_by_word_count(
            doc_indices,
            term_counts * term_values.to_numpy(zero_copy_only=False)[term_ids],
        )

    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_indices, term_counts)
    is_same_doc = words.owners[1:] == words.owners[:-1]
    first_ids = words.codes[:-1][is_same_doc]
    second_ids = words.codes[1:][is_same_doc]
    bigram_doc_indices = words.owners[1:][is_same_doc]
    bigram_ids = (
        pa.array(first_ids << 32 | second_ids).dictionary_encode().indices.to_numpy()
    )
    bigram_keys, bigram_counts = np.unique(
        bigram_doc_indices << 32 | bigram_ids, return_counts=True
    )
    lengths = pc.utf8_length(words.vocabulary)
    return {
        "words": word_counts,
        "word_length": mean(lengths),
        "short_words": mean(pc.less_equal(lengths, 3)),
        "overlong_words": mean(pc.greater(lengths, 20)),
        "words_of_letters": mean(pc.utf8_is_alpha(words.vocabulary)),
        "words_in_capitals": mean(pc.utf8_is_upper(words.vocabulary)),
        "distinct_words": normalise_by_word_count(doc_indices),
        "words_used_once": normalise_by_word_count(doc_indices[term_counts == 1]),
        "commonest_word": np.maximum(max_term_counts - 1, 0)
        / np.maximum(word_counts, 1),
        "doubled_words": normalise_by_word_count(
            bigram_doc_indices[first_ids == second_ids]
        ),
        "repeated_word_pairs": normalise_by_word_count(
            bigram_keys >> 32, bigram_counts - 1
        ),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    line_counts = np.bincount(lines.owners, minlength=len(texts))

    def mean(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / np.maximum(line_counts, 1)

    doc_indices, _, occurrence_counts = lines.term_counts()
    ends_with_full_stop = pc.ends_with(lines.vocabulary, ".").to_numpy(
        zero_copy_only=False
    )
    return {
        "lines": line_counts,
        "line_length": mean(
            lines.owners, pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes]
        ),
        "lines_with_full_stop": mean(lines.owners, ends_with_full_stop[lines.codes]),
        "repeated_lines": mean(doc_indices, occurrence_counts - 1),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.column_stack(
                list(compute_document_statistics(texts[batch_slice]).values())
            )
            for batch_slice in iter_batch_slices(texts)
        ]
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> GradientBoostedTrees:
    """Fit a classifier to ``labels`` (``doc_id``, ``quality`` of 0 or 1) using at most ``max_examples`` documents.

    Examples are sampled by a hash of their id. Features are computed on the executors, so the texts are never
    collected to the driver. Labels that are null, have no matching document or conflict for the same id are ignored.
    With no training examples, the model scores every text 0.5.
    """
    quality = F.col("quality")
    valid_labels = materialize(
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("quality"))
        .where(quality.isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = replace_materialized(
        select_k_smallest(valid_labels, max_examples, hash_uniform("doc_id"), "doc_id"),
        valid_labels,
    )

    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    training_df = materialize(
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .select("doc_id", "quality", extract_features_udf("text").alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
    )
    examples = training_df.toArrow().sort_by("doc_id")
    drop_materialized(sampled_labels, training_df)
    num_features = len(compute_document_statistics(pa.array([""])))
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, num_features)
    )
    return fit_boosted_trees(
        feature_matrix, examples["quality"].to_numpy(), boosting_config
    )


def quality_score(text: Column | str, model: GradientBoostedTrees) -> Column:
    """Return the predicted probability that a text would be labelled high quality.

    Null texts are scored as empty, and long texts are not truncated. The score depends only on the text, so
    duplicates get the same score.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return score_udf(text)


def filter_by_quality_score(
    documents: DataFrame,
    model: GradientBoostedTrees,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose ``quality_score`` is at least ``threshold``, with all columns. Empty input returns no rows."""
    return documents.where(quality_score("text", model) >= threshold)
