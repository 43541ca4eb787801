"""Preprocessing queries for the ``game_frames`` table in a data directory. Corrupt frames get null pixels."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.frames.transitions import DOWNSCALE_FACTOR, store_transitions
from tallyloom.plans.scratch import scratch_path
from tallyloom.sources.tables import Table

FRAMES = Table(
    "game_frames",
    {
        "frame_id": "bigint",
        "episode_id": "bigint",
        "step_no": "int",
        "height": "int",
        "width": "int",
        "pixels": "binary",
    },
)


def stored_transitions(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the replay table of consecutive downscaled frames and read it back. Defaults to a scratch path."""
    return store_transitions(
        FRAMES.read(spark, data_dir), output_uri or scratch_path(spark, "replay")
    )


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return FRAMES.read(spark, data_dir).select("frame_id", "height", "width", "pixels")
