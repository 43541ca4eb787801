"""Experience replay table for training a game agent: consecutive frame pairs with a reward and a terminal flag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.images import downscale_frames
from tallyloom.plans.lookup import Lookup
from tallyloom.plans.partitioning import number_rows
from tallyloom.plans.scratch import materialize, scratch_scope
from tallyloom.sources.outputs import write_table

DOWNSCALE_FACTOR = 5

_IMAGE_COLUMNS = ("height", "width", "pixels")


def frame_transitions(frames: DataFrame) -> DataFrame:
    """Pair each non-terminal frame with the next frame in its episode, ordered by ``step_no`` and ``frame_id``.

    ``reward`` is the running count of transitions across all episodes in order, and ``is_done`` marks the
    last transition of an episode. Frames are numbered with a range-partitioned sort and self-joined on the
    row number, so even a very long episode is distributed across tasks.
    """
    numbered = number_rows(frames, ["episode_id", "step_no", "frame_id"], "place")
    episode_stats = numbered.groupBy("episode_id").agg(
        F.max("place").alias("last_place"), F.count("*").alias("row_count")
    )
    episode_lookup = Lookup.measure_stored(
        number_rows(episode_stats, ["episode_id"], "earlier_episodes")
    )
    lookup_columns = {name: name for name in ("last_place", "earlier_episodes")}
    current_frames = episode_lookup.attach(
        numbered, F.col("episode_id"), "episode_id", lookup_columns
    ).where("place < last_place")
    next_frames = numbered.selectExpr(
        "place - 1 AS place",
        *(f"{name} AS next_{name}" for name in ("frame_id", *_IMAGE_COLUMNS)),
    )
    return current_frames.join(next_frames, "place").selectExpr(
        "frame_id",
        "next_frame_id",
        "episode_id",
        "place + 1 - earlier_episodes AS reward",
        "place + 1 = last_place AS is_done",
        *_IMAGE_COLUMNS,
        *(f"next_{name}" for name in _IMAGE_COLUMNS),
    )


def store_transitions(
    frames: DataFrame, output_uri: str, factor: int = DOWNSCALE_FACTOR
) -> DataFrame:
    """Overwrite ``<output_uri>/transitions`` with the downscaled frames' transitions. Corrupt frames get null pixels."""
    with scratch_scope(frames.sparkSession):
        downscaled = materialize(downscale_frames(frames, factor), "frames")
        return write_table(frame_transitions(downscaled), output_uri, "transitions")
