"""Model rollout for the scoring stream: cutover and shadow scoring."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.models.sentiment import CURRENT, PREVIOUS, Scorer, SentimentModel
from postpulse.models.training import Trainer, TrainingSettings, labelled_examples
from postpulse.operators.lexicon import Lexicon, with_clean_tokens
from postpulse.operators.messages import decode_posts, is_scorable
from postpulse.operators.partitions import compact_partitions
from postpulse.plans.model_fitting import store_model
from postpulse.schemas import INT, LONG, TEXT, record
from postpulse.sources.scratch import pin
from postpulse.sources.tables import Table
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    cached,
    start_query,
)
from postpulse.streaming.scoring import DEFAULT_CUTOVER, split_at

SCORED_MESSAGE_SCHEMA = record(message_id=LONG, name=TEXT, state=TEXT)
ATTRIBUTED_SCORE_SCHEMA = record(SCORED_MESSAGE_SCHEMA, model_name=TEXT, sentiment=INT)
SHADOW_SCORE_SCHEMA = record(
    SCORED_MESSAGE_SCHEMA, stored_sentiment=INT, new_sentiment=INT
)


def start_scoring_into_table(
    messages: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    scores: Table,
    rejects: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Decode each batch of posts and append ``score_fn(posts)`` to ``scores``.

    ``score_fn`` must add columns without dropping rows. Rows with a null ``tweet`` go to
    ``rejects``. Only the output columns are cached between the two writes, so no task rereads the
    post text.

    The checkpoint stores only source offsets, so a query can resume from it with a different
    ``score_fn``.
    """
    output_columns = dict.fromkeys(
        [*scores.schema.names, *rejects.schema.names, "outcome"]
    )

    def write_batch(batch_messages: DataFrame, batch_name: str) -> None:
        posts = decode_posts(batch_messages).withColumns(
            {
                "name": F.col("subject"),
                "payload": F.when(~is_scorable(), F.col("payload")),
            }
        )
        with cached(score_fn(posts).select(*output_columns)) as results:
            scores.append(results.filter(is_scorable()), batch_name)
            rejects.append(
                compact_partitions(results.filter(~is_scorable())), batch_name
            )

    return start_query(messages, "score into table", write_batch, checkpoint, trigger)


def _score_with_model_name(posts: DataFrame, scorer: Scorer) -> DataFrame:
    return scorer.score(posts).withColumn("model_name", F.lit(scorer.model.name))


def stream_model_swap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: str = DEFAULT_CUTOVER,
    old_model: str = PREVIOUS,
    new_model: str = CURRENT,
) -> DataFrame:
    """Switch models on the scoring stream at ``cutover``, scoring each message exactly once.

    The query stops and resumes from the same checkpoint. Each row in ``attributed_scores``
    records the model that produced it.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    lexicon = Lexicon(warehouse.read("lexicon"))
    models = warehouse.read("sentiment_models")
    inbox = warehouse.output("inboxes/stream_model_swap", schemas.POST_MESSAGE_SCHEMA)
    scores = warehouse.output("attributed_scores", ATTRIBUTED_SCORE_SCHEMA)
    before, after = split_at(warehouse.read("post_messages"), cutover)
    for phase, phase_messages, model_name in (
        ("before", before, old_model),
        ("after", after, new_model),
    ):
        inbox.append(phase_messages, phase)
        scorer = Scorer(lexicon, SentimentModel.load(models, model_name))
        start_scoring_into_table(
            inbox.read_stream(),
            partial(_score_with_model_name, scorer=scorer),
            scores,
            warehouse.table("rejected_messages"),
            warehouse.checkpoint("stream_model_swap"),
            AVAILABLE_NOW,
        ).awaitTermination()
    return scores.read()


def retrain_and_score_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_model: str = CURRENT,
    new_model: str = "candidate",
    max_examples: float = TrainingSettings.max_examples,
    min_significance: float = TrainingSettings.min_significance,
) -> DataFrame:
    """Train a model on all labelled posts and run it in shadow mode alongside the stored model.

    Both predictions for each message are written to ``shadow_scores``. Text is cleaned only once.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    baseline = Scorer.load(warehouse, stored_model)
    examples = baseline.lexicon.normalize(
        labelled_examples(warehouse.read("labeled_posts"))
    )
    settings = TrainingSettings(
        max_examples=max_examples, min_significance=min_significance
    )
    trainer = Trainer(pin(examples.select("tokens", "label")), settings)
    candidate = Scorer(baseline.lexicon, store_model(warehouse, trainer.fit(new_model)))

    def score_with_both_models(posts: DataFrame) -> DataFrame:
        scored = baseline.score_tokens(with_clean_tokens(posts), "stored_sentiment")
        return candidate.score_tokens(scored, "new_sentiment")

    scores = warehouse.output("shadow_scores", SHADOW_SCORE_SCHEMA)
    start_scoring_into_table(
        warehouse.stream_plain("post_messages"),
        score_with_both_models,
        scores,
        warehouse.table("rejected_messages"),
        warehouse.checkpoint("retrain_and_score_stream"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return scores.read()
