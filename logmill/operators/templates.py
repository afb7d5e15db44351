"""Generate model templates, the keys under which line labels are stored.

A *predictor* maps a list of messages to one template each. Callers pass either a factory or a
``TemplateModel``, such as a loaded checkpoint. A factory is called once per Python worker, so the
model is loaded on the executors and never serialized. The default is the weak template, which is
the training target for template models.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pandas as pd
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, pandas_udf

from logmill.functions import masks
from logmill.functions.headers import strip_bracketed_timestamp
from logmill.functions.text import signature, single_spaced, strip
from logmill.operators.parsing import with_template
from logmill.runtime.fingerprints import fingerprint
from logmill.runtime.sizes import join_lookup_table

logger = logging.getLogger(__name__)

Predictor = Callable[[list[str]], Sequence[str]]
PredictorFactory = Callable[[], Predictor]

PREDICTION_BATCH = 64

# Dataset name for rows combined from all source systems.
COMBINED_DATASET = "ALL_combined"

TEMPLATED_SCHEMA = (
    "source_file string, line_no long, timestamp timestamp_ntz, level string, source string, "
    "template string, raw string"
)


@dataclass(frozen=True)
class TemplateModel:
    """A predictor as a DataFrame transform: ``answer`` derives ``_answer`` from ``_message``.

    Models with the same ``identity`` must return the same predictions. Models that may be
    unavailable define ``prepare``. A task calls it with the ledger entry of each job that will use
    the model, and any exception it raises fails only that job.
    """

    identity: str
    answer: Callable[[DataFrame], DataFrame]
    prepare: Callable[[dict], object] | None = None

    @classmethod
    def native(
        cls, identity: str, transforms: Sequence[Callable[[Column], Column]]
    ) -> "TemplateModel":
        """Build a model that applies native column expressions to the message."""
        return cls(
            identity, lambda df: with_template(df, "_answer", "_message", transforms)
        )

    @classmethod
    def in_tasks(
        cls, identity: str, factory: PredictorFactory, skip_dedup: bool = False
    ) -> "TemplateModel":
        """Build a model that runs a predictor in each task.

        Inference costs far more than a shuffle, so batch queries deduplicate the messages first.
        Set ``skip_dedup`` for predictors that are cheaper than the shuffle.
        Each worker caches the loaded predictor by identity for all later tasks and jobs.
        """
        cache_key = uuid.uuid5(uuid.NAMESPACE_OID, identity)

        def get_predictor() -> Predictor:
            if (predictor := ModelCache.get(cache_key)) is None:
                ModelCache.add(cache_key, predictor := factory())
            return predictor

        def add_predictions(df: DataFrame) -> DataFrame:
            prediction_cols = {"_answer": predict_column("_message", get_predictor)}
            if skip_dedup or df.isStreaming:
                return df.withColumns(prediction_cols)
            num_partitions = df.sparkSession.sparkContext.defaultParallelism
            distinct_messages = (
                df.select("_message").distinct().repartition(num_partitions)
            )
            return join_lookup_table(
                df, distinct_messages.withColumns(prediction_cols), "_message"
            )

        return cls(identity, add_predictions, lambda _job: get_predictor())


AnyPredictor = TemplateModel | PredictorFactory | None

WEAK_TEMPLATES = TemplateModel.native("weak-template", masks.WEAK_MASKS)
SIGNATURES = TemplateModel.native("signature", (single_spaced, signature))


def as_model(predictor: AnyPredictor) -> TemplateModel:
    """Convert any predictor to a model. A factory is identified by its name and bound values."""
    if predictor is None or isinstance(predictor, TemplateModel):
        return predictor or WEAK_TEMPLATES
    try:
        return TemplateModel.in_tasks(fingerprint(predictor), predictor)
    except (TypeError, RuntimeError) as error:
        raise TypeError(
            "give this predictor an identity with TemplateModel.in_tasks"
        ) from error


def with_prediction(
    df: DataFrame, output_col: str, message: Column, predictor: AnyPredictor = None
) -> DataFrame:
    """Add the whitespace-stripped prediction for ``message`` as ``output_col``.

    An empty message or a failed prediction yields an empty string.
    """
    predicted = as_model(predictor).answer(df.withColumn("_message", message))
    prediction = coalesce(strip("_answer"), lit(""))
    return predicted.withColumn(output_col, prediction).drop("_message", "_answer")


def generate_templates(
    lines: DataFrame, predictor: AnyPredictor = None, keep_timestamp: bool = False
) -> DataFrame:
    """Add the ``model_template`` of ``raw``.

    The leading ``[...]`` is left out unless ``keep_stamp`` is set, so that the same event at
    two times gets the same template.
    """
    message = strip("raw") if keep_timestamp else strip_bracketed_timestamp("raw")
    return with_prediction(lines, "model_template", message, predictor)


def build_templated_records(
    parsed: DataFrame, predictor: AnyPredictor = None, dataset: str = COMBINED_DATASET
) -> DataFrame:
    """Add model templates to the rows with a non-empty message, as ``TEMPLATED_SCHEMA``.

    ``source`` is the component, falling back to ``dataset`` if that is null or empty.
    """
    messages = parsed.where(col("message") != "")
    return with_prediction(messages, "template", col("message"), predictor).select(
        "source_file",
        "line_no",
        "timestamp",
        coalesce("level", lit("")).alias("level"),
        coalesce(nullif("component", lit("")), lit(dataset)).alias("source"),
        "template",
        col("message").alias("raw"),
    )


def predict_column(message: Column | str, factory: PredictorFactory) -> Column:
    """Run batched inference on ``message``. Empty messages and failed predictions yield null."""

    @pandas_udf("string")
    def predict(input_batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predictor = None
        for messages in input_batches:
            predictor = predictor or factory()
            predictions = {}
            for batch in batched(
                filter(None, messages.dropna().unique()), PREDICTION_BATCH
            ):
                predictions.update(_predict_with_bisection(predictor, list(batch)))
            yield pd.Series(
                [predictions.get(message) for message in messages], dtype=object
            )

    return predict(message)


def _predict_with_bisection(
    predictor: Predictor, messages: list[str]
) -> dict[str, str]:
    """Return predictions by message, bisecting a failed batch to isolate and skip bad messages."""
    try:
        pairs = zip(messages, predictor(messages), strict=True)
        return {
            message: prediction
            for message, prediction in pairs
            if isinstance(prediction, str)
        }
    except Exception as error:
        if len(messages) == 1:
            logger.warning("no template for a message: %r", error)
            return {}
    middle = len(messages) // 2
    return _predict_with_bisection(
        predictor, messages[:middle]
    ) | _predict_with_bisection(predictor, messages[middle:])
