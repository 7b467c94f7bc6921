"""Record held-out evaluation scores so that model degradation can be detected."""

from ticklake import schemas
from ticklake.functions import epoch
from ticklake.models.evaluation import Evaluation
from ticklake.operators.rows import union_all
from ticklake.sources.lake import Lake
from ticklake.sources.literals import create_single_row_df


def record_scores(lake: Lake, evaluation: Evaluation) -> None:
    """Append one row per score to the ``model_scores`` table."""
    metadata = {"model": evaluation.model, "scored_timestamp": epoch.now()}
    score_dfs = (
        create_single_row_df(
            lake.spark, schemas.MODEL_SCORES, metric=metric, value=value, **metadata
        )
        for metric, value in evaluation.scores.items()
    )
    with lake.exclusive("model_scores", wait=True):
        lake.model_scores.append(union_all(score_dfs))
