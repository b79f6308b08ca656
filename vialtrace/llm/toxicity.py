"""Toxicity scoring using gradient-boosted trees on dense document-level features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, pmod, struct, when, xxhash64

from vialtrace.llm.lexicon import NUM_FOLDS, FULL_VIEW, Lexicon, normalize_words
from vialtrace.llm.model_files import read_model_parts, write_model_parts
from vialtrace.llm.passages import iter_passage_arrays
from vialtrace.llm.sampling import labelled_sample
from vialtrace.llm.tasks import make_arrow_udf, slice_bounds, sanitize_text
from vialtrace.llm.vectors import to_list_array
from vialtrace.llm.words import TokenizedTexts, distinct_pairs
from vialtrace.runtime import materialize

# Second-person forms in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "youre",
    "yours",
    "yourself",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "eres",
)
PRONOUN_WINDOW_WORDS = 5
# Matches letters separated by digits or symbols, or the same letter repeated four times.
OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[\d*#$@!_]+\pL",
        r"(?:^|\PL)\pL[.-]\pL[.-]\pL",
        *(letter * 4 for letter in ascii_lowercase),
    ]
)
# Each threshold defines a density feature over the lexicon terms with at least that weight.
WEIGHT_THRESHOLDS = (0.2, 0.45, 0.7)
TOP_K_WORDS = 3
STYLE_FEATURES = ("capitals", "punctuation", "exclamations", "obfuscation")
CALIBRATION_FOLD = 0
PRIOR_POINTS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Predicts a constant ``toxic_share`` unless it was trained on both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        trees: int = 15,
        depth: int = 3,
        max_terms: int = 50_000,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` labelled documents, sampled by ``labelled_sample``.

        The trees are trained on 80% of the sample and the rest is held out for calibration. With no examples, every
        score is 0. The lexicon keeps the ``max_terms`` words and stems most strongly associated with toxicity.
        """
        examples = labelled_sample(
            docs, labels, label_column, max_examples, id_column, text_column
        )
        examples = examples.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS)))
        is_train = col("fold") != CALIBRATION_FOLD
        toxic_share, train_toxic_share = examples.agg(
            avg("label"), avg(when(is_train, col("label")))
        ).first()
        if train_toxic_share in (None, 0, 1):
            return cls(toxic_share or 0.0)

        lexicon = Lexicon.learn(examples, toxic_share, max_terms)
        features_df = materialize(
            _with_features(examples, lexicon, col("fold")).drop("text")
        )
        # The sample size is bounded, so use one sorted partition to keep the many small jobs fast and deterministic.
        features_df = features_df.coalesce(1).sortWithinPartitions(
            vector_to_array("features"), "label"
        )
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.3,
            minInstancesPerNode=2,
            maxBins=128,
            seed=0,
        )
        gbt_model = gbt.fit(features_df.filter(is_train))
        return cls(
            toxic_share,
            lexicon,
            gbt_model,
            _fit_calibrator(_with_margin(features_df.filter(~is_train), gbt_model)),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that later deliveries are scored consistently."""
        lexicon_parts = {}
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
            lexicon_parts = {
                "terms": self.lexicon.terms,
                "weights": self.lexicon.weights,
            }
        write_model_parts(
            spark, folder, "toxicity", toxic_share=self.toxic_share, **lexicon_parts
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by :meth:`save`. It produces the same scores as the original."""
        parts = read_model_parts(spark, folder, "toxicity")
        if "terms" not in parts:
            return cls(parts["toxic_share"])
        lexicon = Lexicon(
            pa.array(parts["terms"], pa.string()), np.array(parts["weights"])
        )
        trees = GBTClassificationModel.load(f"{folder}/trees")
        return cls(
            parts["toxic_share"],
            lexicon,
            trees,
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )

    def score(
        self, docs: DataFrame, text_column: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a column with the probability that each text is toxic, without a shuffle.

        The score depends only on the text, so identical texts get identical scores. Null and empty texts have
        all-zero features, and long texts are not truncated. All rows (including duplicates) and all other columns
        are preserved; an existing ``output`` column is replaced.
        """
        if self.trees is None:
            return docs.withColumn(output, lit(self.toxic_share))
        input_df = docs.select(
            struct("*").alias("row"), sanitize_text(text_column).alias("text")
        )
        margins_df = _with_margin(
            _with_features(input_df, self.lexicon, lit(FULL_VIEW)), self.trees
        )
        other_columns = (
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() != output.lower()
        )
        return self.calibration.transform(margins_df).select(
            *other_columns, col("calibrated").alias(output)
        )


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, views: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-text feature arrays keyed by name. ``views`` selects the lexicon view used for each text."""
    passage_counts, matches = zip(
        *(_tally(passage, lexicon, views) for passage in iter_passage_arrays(texts))
    )
    totals = {
        name: sum(counts[name] for counts in passage_counts)
        for name in passage_counts[0]
    }
    inv_word_count = 1 / np.maximum(totals["words"], 1)
    matches = pa.concat_batches(matches)
    if len(passage_counts) > 1:
        # Multiple passages always come from a single text, so deduplicate words across them.
        matches = matches.take(pc.index_in(matches["word"].unique(), matches["word"]))
    text_indices = matches["owner"].to_numpy()
    distinct_weights = matches["weight"].to_numpy()

    features = {
        f"density_{threshold}": totals[f"from_{threshold}"] * inv_word_count
        for threshold in WEIGHT_THRESHOLDS
    }
    features["weighted_density"] = totals["squared_weights"] * inv_word_count
    features["distinct_density"] = (
        np.bincount(text_indices, distinct_weights**2, len(texts)) * inv_word_count
    )
    # Noise from chance matches grows with the square root of text length, so this is a signal-to-noise ratio.
    features["evidence"] = features["distinct_density"] / np.sqrt(inv_word_count)
    for rank, top_weights in enumerate(
        _top_k_weights(text_indices, distinct_weights, len(texts)), 1
    ):
        features[f"weight_{rank}"] = top_weights
    features["second_person"] = totals["second_person"] * inv_word_count
    features["second_person_proximity"] = totals["addressed_weights"]
    return features | {name: totals[name] * inv_word_count for name in STYLE_FEATURES}


def _tally(
    texts: pa.Array, lexicon: Lexicon, views: np.ndarray
) -> tuple[dict[str, np.ndarray], pa.RecordBatch]:
    """Return each text's counts (additive across passages) and its distinct lexicon matches with their weights."""
    words = TokenizedTexts(pc.replace_substring(texts, ",", ", "))
    normalized = normalize_words(words.cores).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    term_weights = lexicon.rate(normalized.dictionary)
    match_positions = np.flatnonzero(term_weights.any(axis=1)[codes])
    text_indices = words.owners[match_positions]
    weights = term_weights[codes[match_positions], views[text_indices]]
    is_pronoun = np.asarray(
        pc.is_in(normalized.dictionary, pa.array(SECOND_PERSON_PRONOUNS))
    )[codes]
    length = pc.utf8_length(words.spellings).to_numpy()
    core_length = pc.utf8_length(words.cores).to_numpy()
    counts = {
        "words": words.counts,
        **{
            f"from_{threshold}": words.per_text(text_indices[weights >= threshold])
            for threshold in WEIGHT_THRESHOLDS
        },
        "squared_weights": words.per_text(text_indices, weights**2),
        "second_person": words.per_text(words.owners[is_pronoun]),
        "addressed_weights": words.per_text(
            text_indices,
            weights**2 * _pronoun_proximity(match_positions, is_pronoun, words.owners),
        ),
        "capitals": words.total(
            np.asarray(pc.utf8_is_upper(words.cores)) & (core_length > 1)
        ),
        "punctuation": words.total(length - core_length),
        "exclamations": words.total(pc.count_substring(words.spellings, "!")),
        "obfuscation": words.total(
            pc.match_substring_regex(words.cores, f"(?i){OBFUSCATION_PATTERN}")
        ),
    }
    text_idx, code = distinct_pairs(text_indices, codes[match_positions])
    matches = {
        "owner": text_idx,
        "word": normalized.dictionary.take(code),
        "weight": term_weights[code, views[text_idx]],
    }
    return counts, pa.record_batch(matches)


def _top_k_weights(
    text_indices: np.ndarray, weights: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the top weights per text, which long texts do not dilute. ``text_indices`` must be sorted."""
    weights = weights[np.lexsort((-weights, text_indices))]
    rank = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    is_top_k = rank < TOP_K_WORDS
    top_weights = np.zeros((TOP_K_WORDS, num_texts))
    top_weights[rank[is_top_k], text_indices[is_top_k]] = weights[is_top_k]
    return top_weights


def _pronoun_proximity(
    positions: np.ndarray, is_pronoun: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest pronoun in its text, or 0 if none is in the window."""
    pronoun_text_idx = np.pad(
        np.where(is_pronoun, text_indices, -1), PRONOUN_WINDOW_WORDS, constant_values=-1
    )
    offsets = (
        offset
        for offset in range(-PRONOUN_WINDOW_WORDS, PRONOUN_WINDOW_WORDS + 1)
        if offset
    )
    return np.max(
        [
            (
                pronoun_text_idx[positions + PRONOUN_WINDOW_WORDS + offset]
                == text_indices[positions]
            )
            / abs(offset)
            for offset in offsets
        ],
        axis=0,
    )


def _with_features(df: DataFrame, lexicon: Lexicon, view: Column) -> DataFrame:
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(lexicon)

    def compute_features(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, views in (struct_array.flatten() for struct_array in arrays):
            for bounds in slice_bounds(texts):
                features = extract_text_features(
                    texts[bounds], broadcast_lexicon.value, views[bounds].to_numpy()
                )
                yield to_list_array(np.column_stack([*features.values()]))

    features = make_arrow_udf(df.sparkSession, compute_features, "array<double>")(
        struct("text", view.alias("view"))
    )
    return df.withColumn("features", array_to_vector(features))


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn("margin", vector_to_array("probability")[1])


def _fit_calibrator(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit isotonic regression, regularizing sparse regions with an identity prior weighted as about one example."""
    grid_df = holdout_df.sparkSession.range(
        0, PRIOR_POINTS + 1, numPartitions=1
    ).select(col("id") / PRIOR_POINTS)
    prior_df = grid_df.toDF("margin").select("margin", "margin", lit(1 / PRIOR_POINTS))
    points_df = holdout_df.select(
        "margin", col("label").cast("double"), lit(1.0).alias("weight")
    ).union(prior_df)
    return IsotonicRegression(
        featuresCol="margin", weightCol="weight", predictionCol="calibrated"
    ).fit(points_df)
